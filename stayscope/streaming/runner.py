"""Helpers for starting streaming queries with exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.session import ROCKSDB_STATE_SETTINGS, STATE_PROVIDER
from stayscope.sources.storage import session_settings
from stayscope.streaming.seen_keys import StreamDeduplicator


@dataclass(frozen=True)
class Pace:
    """File ingestion settings. The stream triggers every `interval`, such as "1 minute". By default it
    processes all available files, then stops and can be restarted later.

    Deduplication uses the state store for duplicates within `remember_hours` and keys on disk for later ones.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    remember_hours: float = 24.0


AVAILABLE_NOW = Pace()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, which must be idempotent per batch ID.

    The tables are keyed by batch ID, so the checkpoint is also stored in `output` to be retained or deleted with them.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    # The next non-empty batch evicts expired state, so a no-data batch would only write empty tables.
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **_state_settings(stream_df.sparkSession),
    }
    with session_settings(stream_df.sparkSession, settings):
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings unless the session sets a state store provider. Spark's default keeps all keys on the
    heap and copies them in every batch. A restarted query keeps its original provider.
    """
    if spark.conf.get(STATE_PROVIDER, None):
        return {}
    return {
        key: spark.conf.get(key, None) or value
        for key, value in ROCKSDB_STATE_SETTINGS.items()
    }


def start_deduplicated(
    stream_df: DataFrame,
    key: str,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    config: Pace,
) -> StreamingQuery:
    """Like `start`, but keep only the first row per key. Requires a `day` column; each micro-batch is cached."""
    deduplicator = StreamDeduplicator(output, key, config.remember_hours)

    def write_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        with deduplicator.first_deliveries(batch_df) as deduped_df:
            write_batch(deduped_df, batch_id)

    return start(
        deduplicator.without_recent_copies(stream_df),
        write_deduplicated_batch,
        output,
        config,
    )
