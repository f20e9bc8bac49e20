"""Test Katz backoff scores against a recursive, dictionary-based reference implementation."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayscope.llm import count_tables, katz
from stayscope.llm.katz import fit_katz, score_texts
from stayscope.llm.kernels import ngrams, packets
from stayscope.llm.kernels.packets import DistinctKeys, pack, unpack
from stayscope.llm.queries import text_probabilities
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_stored_documents


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatz:
    def __init__(self, texts, order=3, limit=5):
        self.order = order
        self.limit = limit
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.n_with = Counter(
            (len(context), c)
            for context, counts in self.followers.items()
            for c in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(padded[self.order - 1 :])
        ]

    def discounted(self, context_length, count):
        def count_of_counts(r):
            return self.n_with[context_length, r]

        if count > self.limit or (self.limit + 1) * count_of_counts(
            self.limit + 1
        ) >= count_of_counts(1):
            return count
        correction = (
            (self.limit + 1) * count_of_counts(self.limit + 1) / count_of_counts(1)
        )
        ratio = (
            (count + 1) * count_of_counts(count + 1) / count_of_counts(count) / count
            - correction
        ) / (1 - correction)
        return (
            count
            - math.floor((1 - ratio) * count * ngrams.FIXED_POINT_SCALE)
            / ngrams.FIXED_POINT_SCALE
            if 0 < ratio < 1
            else count
        )

    def seen(self, context):
        counts = self.followers.get(context, Counter())
        discounted_counts = {
            word: self.discounted(len(context), count) for word, count in counts.items()
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        return {word: count / total for word, count in discounted_counts.items()}

    def weight(self, context):
        lower_order_mass = (
            math.fsum(
                self.probability(context[1:], word) for word in self.seen(context)
            )
            if context
            else 0
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def rows(self, docs):
        unigram_counts = self.followers[()]
        total = unigram_counts.total() + len(unigram_counts) + 1
        return [
            {
                "doc_id": doc_id,
                "n_tokens": len(tokenize(text)),
                "n_known": sum(token in unigram_counts for token in tokenize(text)),
                "unigram_score": math.fsum(
                    math.log10((unigram_counts[token] + 1) / total)
                    for token in tokenize(text)
                ),
                "score": math.fsum(
                    math.log10(self.probability(*ngram)) for ngram in self.events(text)
                ),
            }
            for doc_id, text, *_ in docs
        ]


def generate_zipf_texts(seed: int, n_texts: int, vocab_size: int = 300) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(vocab_size)]
    weights = [1 / (rank + 1) ** 1.3 for rank in range(vocab_size)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 30)))
        for _ in range(n_texts)
    ]


def collect_scores(spark, rows, model) -> list[dict]:
    return collect_rows(
        score_texts(create_documents_df(spark, rows), model).drop("perplexity")
    )


def test_query_matches_reference_and_outperforms_unigram_baseline(
    spark, generated_data
):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_documents(generated_data)
    ]
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        text for doc_id, text in docs if doc_id not in held_out_ids
    )
    rows = collect_rows(
        text_probabilities(spark, generated_data).withColumnRenamed(
            "base_score", "unigram_score"
        )
    )
    assert {row["doc_id"] for row in rows if row.pop("held_out")} == held_out_ids
    assert {row.pop("train_tokens") for row in rows} == {
        reference.followers[()].total()
    }
    assert all(
        math.isclose(math.log10(row.pop("perplexity")), -row["score"] / row["n_tokens"])
        for row in rows
    )
    assert_same_rows(rows, reference.rows(docs))
    assert (
        sum(
            row["score"] - row["unigram_score"]
            for row in rows
            if row["doc_id"] in held_out_ids
        )
        > 0
    )


def test_edge_case_and_unseen_rows_match_reference_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_BLOCK_BYTES", 3_000)
    monkeypatch.setattr(count_tables, "ENTRIES_PER_PART", 16_000)
    tokenization_cases = [
        "W1\tw2\x0bÉ é  ",
        "w1\xa0w2 w1\x1cw2\r\n",
        "start end <s> </s>",
        "w0 " * 3000,
    ]
    train_rows = [
        *enumerate([*generate_zipf_texts(1, 200), *tokenization_cases]),
        *EDGE_CASE_ROWS[:-1],
    ]
    rows = [
        *train_rows,
        *enumerate(generate_zipf_texts(2, 100, 400)),
        EDGE_CASE_ROWS[-1],
    ]
    model = fit_katz(create_documents_df(spark, train_rows), order=4)
    assert_same_rows(
        collect_scores(spark, rows, model),
        ReferenceKatz((row[1] for row in train_rows), order=4).rows(rows),
    )


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatz([*generate_zipf_texts(3, 200), *["always together"] * 9])
    assert all(reference.discounted(context_length, 1) < 1 for context_length in (1, 2))
    for context in [
        ("start", "start"),
        (b"w0", b"w1"),
        (b"new", b"w0"),
        (b"w0", b"new"),
        ("start", b"always"),
    ]:
        total = math.fsum(
            reference.probability(context, word)
            for word in [*reference.followers[()], b"unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_handles_empty_input(spark):
    model = fit_katz(create_documents_df(spark, []), order=2)
    assert collect_scores(spark, [(1, "any text")], model) == ReferenceKatz(
        [], order=2
    ).rows([(1, "any text")])
    assert (
        collect_scores(
            spark, [], fit_katz(create_documents_df(spark, [(1, "a")]), order=1)
        )
        == []
    )
    with pytest.raises(ValueError, match="order"):
        fit_katz(create_documents_df(spark, []), order=0)


def test_good_turing_discounts_match_hand_computed_values():
    # The cutoff correction is 3 * 4 / 48 = 1/4, so d1 = d2 = (1/2 - 1/4) / (3/4) = 1/3.
    discounts = (
        ngrams.good_turing_discounts({1: 48, 2: 12, 3: 4}, limit=2)
        / ngrams.FIXED_POINT_SCALE
    )
    assert discounts == pytest.approx([0, 2 / 3, 4 / 3, 0], abs=1e-4)
    assert 48 * discounts[1] + 12 * discounts[2] == pytest.approx(48, abs=0.01)


@given(st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**63 - 1)] * 2)))
def test_packets_contain_each_distinct_key_once(pairs):
    keys = list(np.array(pairs, np.int64).reshape(-1, 2).T.copy())
    assert unpack(pa.concat_arrays([pack(keys[0]), pack(keys[1])])).tolist() == [
        *keys[0],
        *keys[1],
    ]
    distinct = DistinctKeys(keys, 5)
    packed = distinct.packets(
        0, distinct.columns() | {"n": distinct.sums(np.ones_like(keys[0]))}
    )
    unpacked_keys = list(
        zip(unpack(packed["key_0"]).tolist(), unpack(packed["key_1"]).tolist())
    )
    assert sorted(zip(unpacked_keys, unpack(packed["n"]))) == sorted(
        Counter(pairs).items()
    )
    assert [unpacked_keys[index] for index in distinct.of_rows()] == pairs


def test_distinct_keys_handles_hash_collisions_and_preserves_order_across_passes(
    monkeypatch,
):
    monkeypatch.setattr(packets, "_MIXER", np.int64(1 << 61))
    keys = list(np.random.default_rng(0).integers(20_000, 20_030, (2, 5_000)))
    single_pass = DistinctKeys(keys, 4)
    distinct = np.stack(list(single_pass.columns().values()))
    assert (
        distinct.shape[1] == len(set(zip(*keys)))
        and (distinct[:, single_pass.of_rows()] == keys).all()
    )
    keys_by_pass = [
        np.stack(list(DistinctKeys(keys, 4, (pass_index, 2)).columns().values()))
        for pass_index in (0, 1)
    ]
    assert (
        all(pass_keys.size for pass_keys in keys_by_pass)
        and (np.hstack(keys_by_pass) == distinct).all()
    )


def test_scoring_training_texts_skips_redundant_count_lookups(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_BLOCK_BYTES", 3_000)
    lookup_calls = []

    def spy_look_up(source, key_fn, table, *args, **kwargs):
        lookup_calls.append(
            (table, {part for (part,) in source.rows.select("part").collect()})
        )
        return count_tables.look_up(source, key_fn, table, *args, **kwargs)

    monkeypatch.setattr(katz, "look_up", spy_look_up)
    train_rows = list(enumerate(generate_zipf_texts(4, 200)))
    new_rows = list(enumerate(generate_zipf_texts(5, 30, 400), 200))
    model = fit_katz(create_documents_df(spark, train_rows), order=2)
    assert not lookup_calls
    rows = collect_rows(
        score_texts(
            create_documents_df(spark, new_rows), model, with_training=True
        ).drop("perplexity")
    )
    assert_same_rows(
        rows,
        ReferenceKatz((text for _, text in train_rows), order=2).rows(
            [*train_rows, *new_rows]
        ),
    )
    (source_partitions,) = [
        parts for table, parts in lookup_calls if table is model.counts[2]
    ]
    assert min(source_partitions) >= model.training.count


def plain_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + plain_varint(value >> 7)
    )


@pytest.mark.parametrize("step", [1, 3, 64, 1 << 15])
def test_varints_of_all_lengths_round_trip_across_chunk_boundaries(monkeypatch, step):
    monkeypatch.setattr(packets, "_STEP", step)
    boundary_values = [
        value
        for bits in range(63)
        for value in ((1 << bits) - 1, 1 << bits, (2 << bits) - 1)
    ]
    values = [
        *boundary_values,
        *[0] * 200,
        *random.Random(0).choices(boundary_values, k=500),
        *range(128),
        2**63 - 1,
    ]
    offsets = [0, 0, 1, 64, 64, 192, 700, len(values), len(values)]
    packed = pack(np.array(values), np.array(offsets))
    assert packed.to_pylist() == [
        b"".join(map(plain_varint, values[start:stop]))
        for start, stop in pairwise(offsets)
    ]
    assert unpack(packed).tolist() == values
    assert unpack(packed[3:6]).tolist() == values[64:700]


def test_pack_and_unpack_large_column_with_bounded_peak_memory():
    values = np.random.default_rng(0).integers(0, 1 << 21, 1_000_000, np.int32)
    pack(values[:10])
    tracemalloc.start()
    try:
        unpacked = unpack(pack(values))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (unpacked == values).all() and peak_bytes < 4 * values.nbytes
