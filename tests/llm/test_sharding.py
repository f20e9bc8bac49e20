from collections import Counter
from itertools import cycle, islice

import pytest
import xxhash

from stayscope.llm import queries
from stayscope.llm.sharding import (
    _offset_and_skip,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    read_stored_documents,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(64))
    slot_counts = Counter(lookup_table).values()
    assert len(slot_counts) == 64 and max(slot_counts) - min(slot_counts) <= 1
    assert lookup_table == build_lookup_table(reversed(range(64)))


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("shards, size", [(range(3), 100), ([], 101), (range(8), 7)])
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_writes_each_row_once_to_its_assigned_shard(spark, tmp_path):
    lookup_table = build_lookup_table([3, 5, 8], 101)
    rows = [*EDGE_CASE_ROWS, *((None, f"text {i}") for i in range(90))]
    sharded_df = assign_shards(
        create_documents_df(spark, rows).withColumnRenamed("lang", "shard"),
        lookup_table,
    )
    written_rows = collect_rows(write_shards(sharded_df, str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        row[:2] for row in rows
    )
    assert all(row["shard"] == lookup_table[row["slot"]] for row in written_rows)
    assert len({row["shard"] for row in written_rows if row["doc_id"] == 905}) == 1
    assert {row["shard"] for row in written_rows if row["doc_id"] is None} == {3, 5, 8}
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=3",
        "shard=5",
        "shard=8",
    }
    assert_extra_columns_preserved(written_rows)


def test_query_assigns_every_document_to_a_shard(spark, generated_data):
    assignments = collect_rows(queries.shard_placement(spark, generated_data))
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_stored_documents(generated_data)
    }
    assert (
        len(assignments) == len(expected_sizes)
        and {row["doc_id"]: row["text_bytes"] for row in assignments} == expected_sizes
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert write_shards(
        assign_shards(create_documents_df(spark, []), build_lookup_table([0], 7)),
        str(tmp_path / "none"),
    ).isEmpty()


def test_shard_assignment_matches_reference_maglev_hashing(spark):
    preferences = {shard: _offset_and_skip(shard, 101) for shard in (3, 5, 8, 13)}
    preferences = {
        shard: [(offset + i * skip) % 101 for i in range(101)]
        for shard, (offset, skip) in preferences.items()
    }
    shard_by_slot = {}
    for shard in islice(cycle(preferences), 101):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    for row in assign_shards(
        create_documents_df(spark, [(doc_id, "") for doc_id in range(500)]),
        build_lookup_table(preferences, 101),
    ).collect():
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(row.doc_id.to_bytes(8, "little"), 42), signed=True
            )
            % 101
        )
        assert (row.slot, row.shard) == (slot, shard_by_slot[slot])
