"""Test the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stayscope.llm import prefix_trie
from stayscope.llm.kernels import trie
from stayscope.llm.prefix_trie import (
    build_prefix_trie,
    collect_turns,
    with_terminal_digests,
)
from stayscope.llm.queries import shared_prefixes
from stayscope.llm.tables import CONVERSATIONS
from stayscope.sources.storage import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS


def reference_nodes(conversations) -> list[dict]:
    """Return the expected trie nodes for `(conv_id, turns)` pairs, where each turn is `(role, text)`."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations:
        terminal_ids[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return [
        {
            "conv_id": min(conv_ids),
            "depth": len(node),
            "parent_conv_id": min(ids_by_prefix[node[:-1]]) if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(
                not children[descendant] for descendant in get_subtree(node)
            ),
            "saved_tokens": sum(
                (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            "ends_sha256": hashlib.sha256(
                ",".join(map(str, sorted(terminal_ids[node]))).encode()
            ).hexdigest(),
        }
        for node, conv_ids in ids_by_prefix.items()
    ]


def generate_shared_prefix_conversations() -> list[tuple[int, list]]:
    """Generate conversations with many shared prefixes. A third are identical, some are empty and one is long."""
    rng = random.Random(4)
    turns = [
        ("user", "hi"),
        ("user", "hé 🙂"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    paths = (
        [rng.choices(turns, k=rng.randint(0, 6)) for _ in range(400)]
        + [turns[:3]] * 200
        + [turns[:1] * 150]
    )
    return list(zip(rng.sample(range(-500, 5000), len(paths)), paths, strict=True))


def table(spark, conversations):
    rows = [
        (conv_id, turns and [dict(role=role, text=text) for role, text in turns])
        for conv_id, turns in conversations
    ]
    return create_local_df(
        spark, rows, "conv_id long, messages array<struct<role: string, text: string>>"
    ).repartition(3)


@pytest.mark.parametrize(
    ("n_shards", "skeleton_nodes"),
    [(1, 1000), (7, 100_000), (40, 100_000), (20, 40), (5, 0)],
)
def test_trie_is_independent_of_sharding(spark, monkeypatch, n_shards, skeleton_nodes):
    monkeypatch.setattr(prefix_trie, "MAX_SKELETON_NODES", skeleton_nodes)
    monkeypatch.setattr(trie, "_IDS_PER_ROW", 7)
    result = build_prefix_trie(
        table(spark, generate_shared_prefix_conversations()), n_shards=n_shards
    )
    assert_same_rows(
        collect_rows(with_terminal_digests(result).drop("node", "parent")),
        reference_nodes(generate_shared_prefix_conversations()),
    )


def test_identical_conversations_are_distributed_across_shards(spark):
    result = build_prefix_trie(
        table(spark, [(conv_id, [("user", "same")]) for conv_id in range(4000)]),
        n_shards=8,
    )
    id_chunks = sorted(row.conv_ids for row in result.endings.collect())
    assert [conv_id for chunk in id_chunks for conv_id in chunk] == list(range(4000))
    assert len(id_chunks) == 8 and max(map(len, id_chunks)) < 1000


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (4, 0, "", None),
        (4, 1, "user", long_text + "y"),
        (None, 0, "user", "a"),
    ]
    turns_df = create_local_df(spark, rows, CONVERSATIONS.schema).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "messages"], lit(1))
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [("user", "a"), ("user", "b")],
        4: [("", ""), ("user", long_text + "y")],
    }
    conversations_df = collect_turns(turns_df).withColumns(
        dict.fromkeys(["path", "weights", "shard"], lit(1))
    )
    assert_same_rows(
        collect_rows(shared_prefixes(conversations_df)),
        reference_nodes(expected.items()),
    )


def test_handles_empty_conversations_duplicates_and_empty_input(spark):
    conversations = [(5, None), (3, []), (4, [(None, "a")]), (4, [("", "a")])]
    expected = [(5, []), (3, []), (4, [("", "a")]), (4, [("", "a")])]
    assert_same_rows(
        collect_rows(shared_prefixes(table(spark, conversations))),
        reference_nodes(expected),
    )
    assert shared_prefixes(table(spark, [])).collect() == []
