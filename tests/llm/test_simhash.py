import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, transform, xxhash64

from stayscope.llm import queries
from stayscope.llm.components import connected_components
from stayscope.llm.expressions import index_range, lower_ascii, ngram_at, split_words
from stayscope.llm.kernels.hamming import spanning_links
from stayscope.llm.kernels.shingles import shingle_hashes
from stayscope.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_stored_documents,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def partition(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def expected_groups(rows) -> Counter:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = partition(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 4)
    )
    return Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other_fingerprint in doc_fingerprints
                    if other_fingerprint in components[fingerprint]
                    and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def test_query_matches_brute_force_pairwise_comparison(spark, generated_data):
    actual = Counter(
        tuple(row.values())
        for row in collect_rows(queries.near_duplicate_groups(spark, generated_data))
    )
    assert actual == expected_groups(
        [(row["doc_id"], row["text"]) for row in read_stored_documents(generated_data)]
    )


@pytest.mark.parametrize("distance, tile_side", [(4, 4096), (4, 16), (1, 16), (7, 64)])
def test_fingerprint_components_match_brute_force(spark, distance, tile_side):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [400, *[4] * 100]:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add((center ^ flip_mask) - (1 << 63))
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = [
        (row["a"], row["b"])
        for row in collect_rows(link_fingerprints(fingerprints_df, distance, tile_side))
    ]
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_finds_all_edges_in_tile_with_many_dissimilar_fingerprints():
    rng = random.Random(0)
    left_fingerprints = [rng.getrandbits(42) for _ in range(700)]
    right_fingerprints = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(42), rng.choice([4, 5])))
        for fingerprint in left_fingerprints
    ]
    tile_table = pa.table(
        {
            "tile": [-5] * 1400,
            "is_right": [False] * 700 + [True] * 700,
            "fingerprint": left_fingerprints + right_fingerprints,
        }
    )
    edges = pa.Table.from_batches(
        spanning_links(iter(tile_table.to_batches(max_chunksize=300)), 4)
    ).to_pylist()
    assert {(edge["b"], edge["a"]) for edge in edges} == set(
        find_near_duplicate_pairs(left_fingerprints + right_fingerprints, 4)
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 60)), (7, 7)]
    roots = collect_rows(
        connected_components(create_local_df(spark, edges, "a long, b long"))
    )
    expected = {node: 100 for node in range(101, 140)} | {
        leaf: 10 for leaf in range(11, 60)
    }
    assert (
        len(roots) == len(expected)
        and {row["node"]: row["root"] for row in roots} == expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark, either_join):
    long_text = generate_text(9, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text + " end"),
        (2, long_text.upper()),
        (None, long_text),
        (3, "one"),
        (4, "Two  Words"),
        (5, "É"),
    ]
    expected = expected_groups(rows)
    assert (
        Counter(
            tuple(row.values())
            for row in collect_rows(
                group_near_duplicates(create_documents_df(spark, rows))
            )
        )
        == expected
    )
    deduplicated_rows = collect_rows(
        drop_near_duplicates(create_documents_df(spark, rows))
    )
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [1, 3, 4, 5, 901, None, 904, 905, 905, 906]
    )
    assert_extra_columns_preserved(deduplicated_rows)


def test_drop_near_duplicates_shuffles_texts_once(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS[:5])
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "cast(_key" not in plan and plan.count("Exchange hashpartitioning(_key") <= 2


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_shingle_hashes_match_spark_sql(spark):
    rng = random.Random(0)
    chars = [
        "a",
        "B",
        "É",
        "😀",
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        " ",
        " ",
        "\t",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    texts_df = create_local_df(
        spark,
        [("".join(rng.choices(chars, k=size)),) for size in range(200)],
        "text string",
    )
    words = split_words(lower_ascii(col("text")))
    n_shingles = greatest(F.size(words) - 3, least(F.size(words), lit(1)))
    hashes = transform(
        index_range(n_shingles), lambda start: xxhash64(ngram_at(words, start, 4))
    )
    expected = texts_df.select(
        col("text").cast("binary").alias("bytes"), hashes.alias("hashes")
    ).toArrow()
    assert (
        shingle_hashes(expected["bytes"].combine_chunks(), 4).to_pylist()
        == expected["hashes"].to_pylist()
    )
    assert shingle_hashes(pa.array([], pa.binary()), 4).to_pylist() == []
