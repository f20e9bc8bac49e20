import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stayscope.llm import queries
from stayscope.llm.bin_plan import plan_bins, reduce_by_dominance
from stayscope.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_stored_documents
from tests.llm.test_bpe import PACKING, reference_token_ids, vocabulary


def optimal_bin_count(lengths, capacity: int) -> int:
    @cache
    def count_min_bins(remaining: tuple, free_space: int) -> int:
        if not remaining:
            return 0
        candidates = (
            (remaining[:i] + remaining[i + 1 :], length)
            for i, length in enumerate(remaining)
        )
        return min(
            (
                count_min_bins(rest, free_space - n)
                if n <= free_space
                else 1 + count_min_bins(rest, capacity - n)
            )
            for rest, n in candidates
        )

    return count_min_bins(tuple(sorted(lengths)), 0)


def best_fit_bin_count(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free_space for free_space in remaining_capacities if free_space >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)


def assert_contiguous_packing(placements, capacity: int) -> int:
    """Assert `(sequence_id, offset, length)` placements are contiguous and within capacity; return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity and list(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


def expected_pieces(rows, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array([*reference_token_ids(PACKING, text), 1], "<u4")
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces[
                doc_id,
                start // capacity,
                start,
                len(piece),
                zlib.crc32(piece.tobytes()),
            ] += 1
    return pieces


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, n_triples = random.Random(0), 0
    for _ in range(400):
        lengths = [
            rng.randint(rng.choice([1, 5, 7]), rng.choice([14, 30])) for _ in range(9)
        ]
        unassigned_counts = np.bincount(lengths, minlength=31)
        fixed_bins = reduce_by_dominance(unassigned_counts)
        remaining_lengths = np.repeat(np.arange(31), unassigned_counts).tolist()
        assert sum(n for _, n in fixed_bins) + optimal_bin_count(
            remaining_lengths, 30
        ) == optimal_bin_count(lengths, 30)
        n_triples += sum(len(bin_items) == 3 for bin_items, _ in fixed_bins)
    assert n_triples > 10


def test_bin_plan_matches_dominance_reduction_followed_by_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        lengths = rng.choices(rng.sample(range(1, 101), 12), k=rng.randint(1, 200))
        placements = [
            (
                run.first_bin + i // run.per_bin,
                run.first_offset + i % run.per_bin * run.length,
                run.length,
            )
            for run in plan_bins(Counter(lengths), 100)
            for i in range(run.n_bins * run.per_bin)
        ]
        assert Counter(length for _, _, length in placements) == Counter(lengths)
        unassigned_counts = np.bincount(lengths, minlength=101)
        n_fixed_bins = sum(n for _, n in reduce_by_dominance(unassigned_counts))
        assert assert_contiguous_packing(
            placements, 100
        ) == n_fixed_bins + best_fit_bin_count(
            np.repeat(np.arange(101), unassigned_counts), 100
        )


def test_bin_plan_size_is_bounded_for_a_trillion_pieces():
    counts = {length: 10**12 // (length + 200) // 3 for length in range(1, 4097)}
    runs = plan_bins(counts, 4096)
    n_bins = max(run.first_bin + run.n_bins for run in runs)
    assert (
        len(runs) < 10 * 4096
        and n_bins < 1.001 * sum(length * n for length, n in counts.items()) / 4096
    )


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, generated_data):
    rows = collect_rows(queries.packed_pieces(spark, generated_data))
    actual = Counter(
        tuple(row[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32"))
        for row in rows
    )
    assert actual == expected_pieces(
        [(row["doc_id"], row["text"]) for row in read_stored_documents(generated_data)],
        4096,
    )
    n_sequences = assert_contiguous_packing(
        [(row["sequence_id"], row["offset"], row["length"]) for row in rows], 4096
    )
    assert n_sequences <= 1.005 * sum(row["length"] for row in rows) / 4096 + 1


def test_packs_edge_case_rows_without_token_loss(spark, many_ranges):
    rows = [*EDGE_CASE_ROWS, *((None, "the same") for _ in range(50))]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), vocabulary(PACKING), 1, 512
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("old"), "_rank": lit(0), "count": lit(0)}),
        512,
    )
    packed_rows = collect_rows(packed_df)
    keys = [
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            row["length"],
            zlib.crc32(row["ids"]),
        )
        for row in packed_rows
    ]
    assert Counter(keys) == expected_pieces(rows, 512)
    assert_contiguous_packing(
        [(row["sequence_id"], row["offset"], row["length"]) for row in packed_rows], 512
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in packed_rows
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 11)], "doc_id long, piece int, length long"),
            10,
        )


def test_empty_input_returns_empty_output(spark):
    assert pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), vocabulary(PACKING), 1)
    ).isEmpty()
