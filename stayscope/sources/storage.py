"""Paths on any Hadoop file system, and intermediate results that outlive a lost executor."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row count threshold for broadcast joins.
MAX_BROADCAST_ROWS = 100_000

# `is_write_complete` relies on the _SUCCESS marker. It is enabled by default, but some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Directories created by `stage`. Only these are ever deleted.
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return True if the directory has the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def require_path(spark: SparkSession, path: str, what: str) -> str:
    if not list_matching_names(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")
    return path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stayscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every file in the scan's file index, including empty files."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    file_names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        file_names, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("file_name")


def pin_file_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's input splits for all later actions. Nothing is persisted; a failed task rereads its split.

    Otherwise Spark recomputes the splits for every action, based on the number of cores available at the time.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def first_row_per_partition(rows: DataFrame) -> DataFrame:
    """Read only the first row of each partition, using the LocalLimit of `limit(1)` without its GlobalLimit."""
    spark = rows.sparkSession
    local_limit = rows.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def is_broadcastable(table: DataFrame, max_rows: int | None = None) -> bool:
    """Return True if a narrow table is within the broadcast row limit, reading only as many rows as needed."""
    return (
        table.select(lit(1))
        .offset(MAX_BROADCAST_ROWS if max_rows is None else max_rows)
        .isEmpty()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that all later actions see the same rows."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    purpose: str,
    options: Mapping[str, str] | None = None,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later reads benefit from column and partition pruning.

    The staging directory is removed by `delete_staged` or when the application exits.
    """
    spark = rows.sparkSession
    staging_dir = make_unique_path(rows.sparkSession, purpose)
    rows.write.options(**(options or {})).parquet(staging_dir, partitionBy=partitions)
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.deleteOnExit(hadoop_path)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir)
    _staged_folders[staged_df] = staging_dir
    return staged_df


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. No later action may depend on them."""
    for df in staged_dfs:
        fs, hadoop_path = _get_fs_and_path(df.sparkSession, _staged_folders.pop(df))
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def column_names(schema: str) -> list[str]:
    return _parse_schema(schema).fieldNames()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so that reading it needs no Python worker."""
    struct = _parse_schema(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
