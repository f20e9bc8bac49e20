"""A versioned, keyed table with atomic updates on plain Parquet.

Each update writes a new numbered directory: `snapshot-<n>` with all rows, or `changes-<n>` with only the changed
rows. A version is committed once Spark writes its _SUCCESS marker, so a job that fails midway leaves the table
unchanged, and rewriting a version is idempotent. Directories older than the latest snapshot are no longer read;
cleanup is left to the table owner's retention policy.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stayscope.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    column_names,
    is_write_complete,
    create_local_df,
    list_matching_names,
)

_SNAPSHOT = "snapshot"
_CHANGES = "changes"

DataFrameFilter = Callable[[DataFrame], DataFrame]


def _version_path(path: str, kind: str, version: int) -> str:
    return f"{path}/{kind}-{version:08d}"


def _iter_committed_versions(
    spark: SparkSession, path: str, before: int | None
) -> Iterator[tuple[int, str, str]]:
    """Yield (version, kind, directory) for each committed version, newest first.

    Passing `before` avoids a directory listing, whose cost would grow with every micro-batch of a stream.
    """
    if before is None:
        names = list_matching_names(spark, f"{path}/{{{_SNAPSHOT},{_CHANGES}}}-[0-9]*")
        before = 1 + max((int(name.partition("-")[2]) for name in names), default=-1)
    for version in reversed(range(before)):
        for kind in (_SNAPSHOT, _CHANGES):
            if is_write_complete(spark, _version_path(path, kind, version)):
                yield version, kind, _version_path(path, kind, version)


def _next_version(spark: SparkSession, path: str) -> int:
    return next(
        (version + 1 for version, _, _ in _iter_committed_versions(spark, path, None)),
        0,
    )


def next_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the path of the next snapshot. Writing it replaces the table and keeps earlier versions readable."""
    return _version_path(path, _SNAPSHOT, _next_version(spark, path))


def latest_snapshot_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the snapshot holding all current rows, or None if the table has no versions."""
    for _, kind, version_dir in _iter_committed_versions(spark, path, None):
        if kind != _SNAPSHOT:
            raise ValueError(
                f"{path} has changes since its last snapshot; read it as a VersionedTable"
            )
        return version_dir
    return None


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one row per key. After `max_changes` deltas, the next update writes a snapshot."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 15

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        return _next_version(self.spark, self.path)

    def read(
        self, before: int | None = None, narrow: DataFrameFilter = lambda df: df
    ) -> DataFrame:
        """Read the current table, or its state just before version `before` was written.

        `narrow` filters rows by key. It is applied before the versions are merged, so excluded rows are not shuffled.
        """
        return self._merge(
            [
                self._read_folder(version_dir)
                for version_dir in self._live_folders(before)
            ],
            narrow,
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by writing `df` as a snapshot."""
        self._write(df, _SNAPSHOT, version)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique in `df`."""
        version_dirs = self._live_folders(before=version)
        if 0 < len(version_dirs) <= self.max_changes:
            self._write(df, _CHANGES, version)
        else:
            self.replace(
                self._merge([df, *map(self._read_folder, version_dirs)]), version
            )

    def accumulate(
        self, df: DataFrame, version: int, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Aggregate `df` into the running totals per key. `agg_funcs` overrides the default sum for a column.

        Only the keys present in `df` are upserted.
        """
        agg_exprs = [
            agg_funcs.get(name, F.sum)(name).alias(name)
            for name in self.columns
            if name not in self.keys
        ]
        union_df = df.withColumn("_touched", lit(True)).unionByName(
            self.read(before=version), allowMissingColumns=True
        )
        totals_df = union_df.groupBy(*self.keys).agg(
            *agg_exprs, F.max("_touched").alias("_touched")
        )
        self.upsert(totals_df.filter("_touched").drop("_touched"), version)

    def _live_folders(self, before: int | None) -> list[str]:
        version_dirs = []
        for _, kind, version_dir in _iter_committed_versions(
            self.spark, self.path, before
        ):
            version_dirs.append(version_dir)
            if kind == _SNAPSHOT:
                break
        return version_dirs

    def _read_folder(self, version_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version_dir)

    def _merge(
        self, dfs_newest_first: list[DataFrame], narrow: DataFrameFilter = lambda df: df
    ) -> DataFrame:
        if len(dfs_newest_first) <= 1:
            return narrow(
                dfs_newest_first[0]
                if dfs_newest_first
                else create_local_df(self.spark, [], self.schema)
            )
        tagged_dfs = [
            df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
        ]
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        ranked_df = narrow(reduce(DataFrame.unionByName, tagged_dfs)).withColumn(
            "_place", row_number
        )
        return ranked_df.filter("_place = 1").drop("_age", "_place")

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            _version_path(self.path, kind, version)
        )
