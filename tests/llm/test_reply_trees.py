"""Test reply tree path selection and conversation formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from stayscope.llm import reply_trees
from stayscope.llm.chat_template import COMMON_CONTROL_TOKENS, ChatTemplate
from stayscope.llm.reply_trees import (
    audit_conversations,
    select_best_paths,
    format_conversations,
    format_reply_trees,
)
from stayscope.llm.tables import CONVERSATIONS
from stayscope.sources import storage
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows

LINKS_SCHEMA = "tree_id long, message_id long, parent_id long, score double"
MESSAGES_SCHEMA = f"{LINKS_SCHEMA}, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_paths_match_reference_traversal(spark):
    rng, edges, expected = random.Random(0), [], set()
    for tree_id in [None, *range(12)]:
        paths = {}
        for message_id in range(rng.choice([1, 2, 40])):
            parent_id = (
                rng.randrange(max(0, message_id - rng.choice([2, 40])), message_id)
                if message_id
                else None
            )
            paths[message_id] = [
                *paths.get(parent_id, []),
                (message_id, rng.choice([None, 0.0, 1.0, 4.0])),
            ]
            edges.append((tree_id, message_id, parent_id, paths[message_id][-1][1]))

        def get_sort_key(path):
            scores = [score for _, score in path if score is not None]
            return -sum(scores) / len(scores) if scores else 1, -len(path), path[-1][0]

        leaves = paths.keys() - {
            parent_id
            for edge_tree_id, _, parent_id, _ in edges
            if edge_tree_id == tree_id
        }
        for branch, path in enumerate(
            sorted((paths[leaf] for leaf in leaves), key=get_sort_key)[:3], 1
        ):
            expected |= {
                (tree_id, branch, message_id, depth)
                for depth, (message_id, _) in enumerate(path)
            }
    actual = collect_rows(
        select_best_paths(
            create_local_df(spark, [*edges, *edges[:5]], LINKS_SCHEMA), branches=3
        ).drop("path_score")
    )
    assert (
        len(actual) == len(expected)
        and {tuple(row.values()) for row in actual} == expected
    )


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    rows = [
        (1, 1, None, None, "user", "Hi"),
        (1, 2, 1, 0.2, "assistant", "No."),
        (1, 3, 1, 0.9, "assistant", "Hello 😀"),
        (1, 4, 1, float("nan"), "assistant", "Eh?"),
        (2, 5, 99, 1.0, "user", "lost"),
        (2, 6, 5, 1.0, "assistant", "found"),
        (3, 7, 8, 1.0, "user", "round"),
        (3, 8, 7, 1.0, "user", "and round"),
        (3, 9, 8, 1.0, "user", "off the cycle"),
    ]
    messages_df = create_local_df(spark, rows, MESSAGES_SCHEMA).withColumn(
        "node", lit("extra")
    )
    first, second = collect_rows(format_reply_trees(messages_df).orderBy("tree_id"))
    assert (
        first["formatted"]
        == "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Hello 😀<|end|>"
    )
    assert (
        first["loss_spans"] == [{"start": 54, "length": 7}]
        and first["path_score"] == 0.9
    )
    assert (
        second["formatted"]
        == "<|turn|>user<|text|>lost<|end|><|turn|>assistant<|text|>found<|end|>"
    )


def make_reply_trees(spark, reply_counts: dict):
    """Create trees with one root question each and direct replies whose score equals their message ID."""
    rows = [
        (tree_id, 0, None, None, "user", f"ask {tree_id}") for tree_id in reply_counts
    ]
    for tree_id, count in reply_counts.items():
        rows += [
            (tree_id, reply_id, 0, float(reply_id), "assistant", f"say {reply_id}")
            for reply_id in range(1, count + 1)
        ]
    return create_local_df(spark, rows, MESSAGES_SCHEMA)


@pytest.mark.parametrize(
    "broadcast_rows", [100, 1], ids=["few large trees", "many large trees"]
)
def test_large_trees_are_pruned_to_selected_paths(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(reply_trees, "MAX_TREE_ROWS", 50)
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", broadcast_rows)
    reply_counts = {None: 300, 1: 200, 2: 5}
    messages_df = make_reply_trees(spark, reply_counts)
    paths_df = select_best_paths(messages_df, branches=2)
    tree_sizes = dict(
        reply_trees._prune_large_trees(messages_df, paths_df)
        .groupBy("tree_id")
        .count()
        .collect()
    )
    assert tree_sizes[None] == tree_sizes[1] == 3
    actual = (
        reply_trees.format_paths(paths_df, messages_df)
        .select("tree_id", "branch", "formatted")
        .collect()
    )
    expected = {
        (
            tree_id,
            rank + 1,
            f"<|turn|>user<|text|>ask {tree_id}<|end|><|turn|>assistant<|text|>say {best_reply_id - rank}<|end|>",
        )
        for tree_id, best_reply_id in reply_counts.items()
        for rank in (0, 1)
    }
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_texts_are_shuffled_once(spark):
    plan = (
        format_reply_trees(make_reply_trees(spark, {1: 3, 2: 5}))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1


def test_random_turns_round_trip_without_control_token_injection(spark):
    fragments = [
        *COMMON_CONTROL_TOKENS,
        "<|turn|>",
        "<|text|>",
        "<|end|>",
        "&#60;",
        "&#38;",
        *"&#<|[\\$\n😀",
        "60;",
        "end|>",
    ]
    rng = random.Random(0)

    def generate_random_text() -> str | None:
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=8))] * 6])

    roles = ["user", "assistant", "assistant", None, "<|end|>\n"]
    conv_ids = [None, *range(60)]
    turn_indices = [None, *range(7)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_indices),
            rng.choice(roles),
            generate_random_text(),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (77, 0, "assistant", "long <s> " * 100_000)]
    formatted_df = format_conversations(
        create_local_df(spark, rows, CONVERSATIONS.schema)
    ).cache()
    texts = {row["tree_id"]: row["formatted"] for row in collect_rows(formatted_df)}
    audits = collect_rows(audit_conversations(formatted_df))
    formatted_df.unpersist()
    assert len(audits) == len({row[0] for row in rows})
    for audit in audits:
        conv_rows = (row for row in rows if row[0] == audit["conv_id"])
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert audit["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        )
        assert audit["n_turns"] == len(turns)
        assert (audit["loss_chars"], audit["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )
        formatted_text = texts[audit["conv_id"]]
        assert formatted_text.count("<|end|>") == len(turns) and not any(
            token in formatted_text for token in COMMON_CONTROL_TOKENS
        )


@pytest.mark.parametrize(
    "settings", [{"turn_end": ""}, {"role_end": "<|end|>"}, {"reserved": ("&amp;",)}]
)
def test_rejects_ambiguous_template(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_empty_input_returns_empty_output(spark):
    assert format_conversations(
        create_local_df(spark, [], CONVERSATIONS.schema)
    ).isEmpty()
