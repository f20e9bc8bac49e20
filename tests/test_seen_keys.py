"""Test exact streaming deduplication with bounded state."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from stayscope.operators import joins
from stayscope.streaming import seen_keys
from stayscope.streaming.runner import Pace, start_deduplicated
from tests.helpers import write_rows
from tests.test_streams import delete_last_commit


class KeyStream:
    """A test stream of keys whose event date advances by six days for every 100 key values."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.batches = {}

    def deliver(self, keys, remember_hours: float = 0):
        write_rows(
            self.folder / "in" / f"{len(self.batches)}.parquet",
            "key bigint",
            [(key,) for key in keys],
        )
        return self.run(remember_hours)

    def run(self, remember_hours: float = 0):
        def collect_batch(batch_df, batch_id):
            self.batches[batch_id] = sorted(row.key for row in batch_df.collect())

        stream_df = self.spark.readStream.schema("key bigint").parquet(
            f"{self.folder}/in"
        )
        dated_df = stream_df.selectExpr(
            "key", "date_add(date'2025-03-01', int(key div 100) * 6) AS day"
        )
        query = start_deduplicated(
            dated_df,
            "key",
            collect_batch,
            f"{self.folder}/out",
            Pace(remember_hours=remember_hours),
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal


def test_state_stays_bounded_and_month_late_duplicates_are_dropped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen_keys, "MAX_LOOSE_BATCHES", 1)
    monkeypatch.setattr(joins, "MAX_POINT_LOOKUPS", 10)
    stream = KeyStream(spark, tmp_path)
    state_row_counts = [
        stream.deliver([*range(100 * step, 100 * step + 90)] * 2) for step in range(6)
    ]
    assert state_row_counts[1:] == [180] * 5

    stream.deliver([3, 95, 510, 600])
    stream.deliver(range(200))
    delete_last_commit(f"{tmp_path}/out")
    del stream.batches[7]
    stream.run()
    assert stream.batches[6] == [95, 600]
    assert stream.batches[7] == [*range(90, 95), *range(96, 100), *range(190, 200)]
    assert list(tmp_path.glob("out/seen_keys/day=2025-03-01/merged=*"))
    assert not list(
        tmp_path.glob(f"out/seen_keys/day={date(2025, 3, 1) + timedelta(18)}/merged=*")
    )


def test_recent_duplicates_are_dropped_without_reading_persisted_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen_keys.StreamDeduplicator, "_read", None)
    stream = KeyStream(spark, tmp_path)
    stream.deliver(range(50), remember_hours=24)
    stream.deliver(range(40, 60), remember_hours=24)
    assert stream.batches == {0: list(range(50)), 1: list(range(50, 60))}


@pytest.mark.parametrize(
    "named, on_disk", [(None, True), ("HDFSBackedStateStoreProvider", False)]
)
def test_state_store_is_disk_backed_unless_provider_is_configured(
    spark, tmp_path, named, on_disk
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    if named:
        session.conf.set(
            provider_key, f"org.apache.spark.sql.execution.streaming.state.{named}"
        )
    original_provider = session.conf.get(provider_key, None)
    stream = KeyStream(session, tmp_path)
    stream.deliver(range(5), remember_hours=24)
    assert session.conf.get(provider_key, None) == original_provider
    session.conf.unset(provider_key)
    stream.deliver(range(3, 8), remember_hours=24)
    assert stream.batches == {0: [0, 1, 2, 3, 4], 1: [5, 6, 7]}
    assert bool(list(tmp_path.glob("out/_checkpoint/state/0/*/2.delta"))) != on_disk
