"""Exact streaming deduplication with bounded state, no matter how late duplicates arrive.

Spark's state store retains each key for a period after its *arrival* time, which catches nearly all duplicates.
Each batch also writes its sorted keys to disk, partitioned by day and by the earliest time they may expire from
state. Duplicates share a day, so a row that passes the state check is looked up only among that day's expired keys.
Days with current traffic have no expired keys and require no reads.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, unix_millis

from stayscope.operators.joins import lookup_join, build_pruning_filter
from stayscope.sources.storage import (
    cached,
    is_broadcastable,
    is_write_complete,
    list_matching_names,
    materialize,
)
from stayscope.sources.tables import overwrite_table

# Compact a day's batches into one sorted table when a lookup would read more than this many.
MAX_LOOSE_BATCHES = 16

_ARRIVAL_COLUMN = "_arrived"


@dataclass(frozen=True)
class StreamDeduplicator:
    """Track the keys seen by a stream writing to `output`. Rows need a `day` column, which duplicates must share.

    A key stays in state for about twice `remember_hours`, which may change between runs. The driver's clock
    must not move backward by more than `remember_hours`.
    """

    output: str
    key: str
    remember_hours: float

    @property
    def _millis(self) -> int:
        return max(1, round(self.remember_hours * 3_600_000))

    def without_recent_copies(self, stream_df: DataFrame) -> DataFrame:
        """Drop rows whose key is in the state store. Pass each resulting micro-batch through `first_deliveries`."""
        # The watermark uses the batch timestamp, so no row is ever dropped as late.
        timestamped_df = stream_df.withColumn(_ARRIVAL_COLUMN, current_timestamp())
        return timestamped_df.withWatermark(
            _ARRIVAL_COLUMN, f"{self._millis} milliseconds"
        ).dropDuplicatesWithinWatermark([self.key])

    @contextmanager
    def first_deliveries(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Cache the batch for reuse and yield it without duplicates of expired keys. Rows with a null key are kept.

        A replayed batch keeps its original timestamp, so it yields the same rows.
        """
        with cached(batch_df):
            expires = (unix_millis(_ARRIVAL_COLUMN) + self._millis).alias("expires")
            keys = batch_df.filter(col(self.key).isNotNull()).select(
                "day", expires, self.key
            )
            partitions = keys.select("day", "expires").distinct().collect()
            expired_paths = {
                day: self._forgotten(keys, day, expiry_ms - self._millis)
                for day, expiry_ms in partitions
            }
            deduped_df = batch_df.drop(_ARRIVAL_COLUMN)
            if paths := [
                path for day_paths in expired_paths.values() for path in day_paths
            ]:
                candidates_df = keys.filter(
                    col("day").isin(
                        [day for day in expired_paths if expired_paths[day]]
                    )
                ).select(self.key)
                stored_df = self._read(keys, paths).filter(
                    build_pruning_filter(candidates_df, self.key)
                )
                duplicates_df = materialize(
                    stored_df.join(candidates_df, self.key, "left_semi")
                )
                deduped_df = lookup_join(
                    deduped_df,
                    duplicates_df,
                    self.key,
                    is_broadcastable(duplicates_df),
                    "left_anti",
                ).select(*deduped_df.columns)
            writer = (
                keys.hint("rebalance", "day")
                .sortWithinPartitions(*keys.columns)
                .write.mode("overwrite")
            )
            writer.partitionBy("day", "expires").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._path)
            yield deduped_df

    @property
    def _path(self) -> str:
        return f"{self.output}/seen_keys"

    def _read(self, like: DataFrame, paths: list[str]) -> DataFrame:
        reader = like.sparkSession.read.schema(like.select(self.key).schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _forgotten(self, keys: DataFrame, day: date, now_ms: int) -> list[str]:
        """Return paths covering all of a day's keys that may have expired by `now_ms`, compacting them if needed."""
        spark = keys.sparkSession
        day_path = f"{self._path}/day={day}"

        def list_expired_timestamps(prefix: str) -> list[int]:
            timestamps = (
                int(name.partition("=")[2])
                for name in list_matching_names(spark, f"{day_path}/{prefix}=*")
            )
            return sorted((ts for ts in timestamps if ts <= now_ms), reverse=True)

        compacted_ts = next(
            (
                ts
                for ts in list_expired_timestamps("merged")
                if is_write_complete(spark, f"{day_path}/merged={ts}")
            ),
            0,
        )
        uncompacted = [
            ts for ts in list_expired_timestamps("expires") if ts > compacted_ts
        ]
        paths = [f"{day_path}/expires={ts}" for ts in uncompacted] + (
            [f"{day_path}/merged={compacted_ts}"] if compacted_ts else []
        )
        if len(uncompacted) <= MAX_LOOSE_BATCHES:
            return paths
        sorted_df = (
            self._read(keys, paths)
            .repartitionByRange(self.key)
            .sortWithinPartitions(self.key)
        )
        overwrite_table(sorted_df, f"{day_path}/merged={uncompacted[0]}")
        return [f"{day_path}/merged={uncompacted[0]}"]
