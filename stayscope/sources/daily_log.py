"""An append-only Parquet table, partitioned by day, with exactly-once batch writes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayscope.sources.storage import (
    column_names,
    exists,
    create_local_df,
    list_matching_names,
)
from stayscope.sources.tables import overwrite_partitions


@dataclass(frozen=True)
class DailyPartitionedLog:
    """A log partitioned as `<day>=.../batch_id=...`, so a retried batch overwrites its own partitions."""

    spark: SparkSession
    path: str
    schema: str
    day: str = "day"
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def days(self) -> list[date]:
        """Return the dates of the existing partitions in ascending order."""
        partition_dirs = list_matching_names(self.spark, f"{self.path}/{self.day}=*")
        return sorted(
            date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
        )

    def next_batch_id(self) -> int:
        """Return the next unused batch ID, for batch jobs that have no streaming query to assign one."""
        partition_dirs = list_matching_names(
            self.spark, f"{self.path}/{self.day}=*/batch_id=*"
        )
        return 1 + max(
            (int(name.partition("=")[2]) for name in partition_dirs), default=-1
        )

    def read(
        self, days: list[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows, optionally limited to `days` and batch IDs below `before`. Other days' files are not listed."""
        if days is None:
            paths = [self.path] if exists(self.spark, self.path) else []
        else:
            paths = [
                f"{self.path}/{self.day}={day}"
                for day in sorted(set(days) & set(self.days()))
            ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint").option(
            "basePath", self.path
        )
        df = reader.parquet(*paths)
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.selectExpr(*self.columns)

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch_id", lit(batch_id))
        overwrite_partitions(batch_df, self.path, [self.day, "batch_id"], self.order)

    def append_new(self, df: DataFrame, key_col: str, days: list[date]) -> None:
        """Append rows whose key is not already stored. Intended for batch jobs.

        `df` must be deduplicated and contain only rows from `days`. Duplicates always fall on the same day,
        so only those partitions are scanned for existing keys.
        """
        batch_id = self.next_batch_id()
        self.append(
            df.join(
                self.read(days, before=batch_id).select(key_col), key_col, "left_anti"
            ),
            batch_id,
        )
