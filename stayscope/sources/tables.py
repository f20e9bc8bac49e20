"""Input table definitions and schemas, with basic read and write helpers."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayscope.functions.clock import day_start
from stayscope.functions.literals import sql_name
from stayscope.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    column_names,
    is_file,
    create_local_df,
    list_matching_names,
    require_path,
)
from stayscope.sources.versioned import latest_snapshot_path
from stayscope.spec import CHURN, FeatureSpec

CATALOG_PREFIX = "table:"

# Format-specific options for a DataFrameReader or DataFrameWriter.
Options = Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, stored as `<name>.parquet` in a data directory."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read_from(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path_in(data_dir))

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table from any source supported by `read_table`, raising if a column is missing."""
        return require_columns(
            read_table(spark, source, self.name), self.columns
        ).selectExpr(*self.columns)

    def read_or_empty(self, spark: SparkSession, source: str | None) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if no source is given."""
        return (
            self.read(spark, source)
            if source
            else create_local_df(spark, [], self.schema)
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files arriving in a directory. A single file is read as one micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_file(spark, require_path(spark, path, self.name)):
            # The file source only accepts directories and globs, so convert the file name to a glob.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        return reader.parquet(path)


EXPORT_FILES = Table(
    "export_files",
    "file_id bigint, file_name string, landed_at timestamp, header_line string",
)
EXPORT_LINES = Table("export_lines", "file_id bigint, line_no bigint, line_text string")
CUSTOMER_FEATURES = Table(
    "customer_features", f"customer_id bigint, {CHURN.columns_ddl}"
)
CHURN_MODELS = Table(
    "churn_models",
    "model_id bigint, created_at timestamp, intercept double, "
    + ", ".join(f"w_{name} double" for name in CHURN.names),
)
MODEL_DEPLOYMENTS = Table(
    "model_deployments",
    "deployment_id bigint, endpoint string, model_id bigint, deployed_at timestamp",
)
PREDICT_REQUESTS = Table(
    "predict_requests",
    "request_id bigint, received_at timestamp, endpoint string, caller string, body string",
)
TRAFFIC_LOG = Table(
    "traffic_log",
    f"log_id bigint, ts timestamp, logged_at timestamp, endpoint string, customer_id bigint, {CHURN.features_ddl}",
)
LOAD_RESPONSES = Table(
    "load_responses",
    "response_id bigint, run_id bigint, endpoint string, sent_at timestamp, http_status int, "
    "duration_ms double, body string",
)
ALERT_THRESHOLDS = Table(
    "alert_thresholds", "metric string, feature string, threshold double"
)


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Raise a ValueError listing any missing columns. Unlike Spark's column resolution, this is case-sensitive."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"Columns are missing: {missing}")
    return df


def read_table(
    spark: SparkSession,
    source: str,
    description: str = "table",
    file_format: str = "parquet",
    options: Options | None = None,
) -> DataFrame:
    """Read a path, the latest snapshot of a versioned table at that path, or a catalog table (`table:<name>`)."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    path = latest_snapshot_path(spark, source) or require_path(
        spark, source, description
    )
    return spark.read.format(file_format).options(**(options or {})).load(path)


def read_traffic_days(
    spark: SparkSession, source: str, first_day: date, last_day: date
) -> DataFrame:
    """Read traffic for an inclusive date range, with partition pruning if the log is partitioned by day."""
    df = require_columns(
        read_table(spark, source, TRAFFIC_LOG.name), TRAFFIC_LOG.columns
    )
    if "day" in df.columns:
        df = df.filter(col("day").between(first_day, last_day))
    in_range = (col("ts") >= day_start(first_day)) & (
        col("ts") < day_start(last_day + timedelta(days=1))
    )
    return df.filter(in_range).selectExpr(*TRAFFIC_LOG.columns)


def repartition_small_scan(
    scan_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a plain scan that has fewer splits than cores, to parallelize expensive per-row work.

    Larger scans are returned unchanged. For a stream, pass `like`, a scan of the batch's data, to count the splits.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if (like or scan_df).rdd.getNumPartitions() >= parallelism
        else scan_df.repartition(parallelism)
    )


def overwrite_table(
    df: DataFrame,
    target: str,
    file_format: str = "parquet",
    options: Options | None = None,
) -> None:
    """Overwrite an entire table, at a path or in the catalog (`table:<name>`), in any format Spark can write."""
    writer = df.write.format(file_format).options(**(options or {})).mode("overwrite")
    if target.startswith(CATALOG_PREFIX):
        writer.saveAsTable(target.removeprefix(CATALOG_PREFIX))
    else:
        writer.options(**SUCCESS_MARKER_OPTIONS).save(target)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("day",),
    order: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite), sorting each file by `order`.

    The rebalance hint writes a small partition as one file and splits a skewed one across tasks.
    """
    rebalanced_df = df.hint("rebalance", *partition_cols)
    writer = (
        rebalanced_df.sortWithinPartitions(*partition_cols, *order)
        if order
        else rebalanced_df
    ).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def overwrite_day_partitions(df: DataFrame, path: str, days: Collection[date]) -> None:
    """Overwrite the given `days` of a day-partitioned table with `df`, without opening other partitions' files.

    Days with no rows are cleared, whereas `overwrite_partitions` alone would leave stale data. `df` is evaluated twice.
    """
    overwrite_partitions(df, path)
    existing_partitions = set(list_matching_names(df.sparkSession, f"{path}/day=*"))
    written_days = {row.day for row in df.select("day").distinct().collect()}
    empty_partitions = [f"day={day}" for day in sorted(set(days) - written_days)]
    # If the table has no partitions yet, write one empty file so that readers can infer the schema.
    for partition in (
        existing_partitions.intersection(empty_partitions)
        if existing_partitions
        else empty_partitions[:1]
    ):
        overwrite_table(df.drop("day").limit(0), f"{path}/{partition}")


def read_parquet_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a Parquet table written from `like`, preserving its schema and column order even if it is empty."""
    return (
        spark.read.schema(like.schema)
        .parquet(path)
        .selectExpr(*map(sql_name, like.columns))
    )


def scan_feature_table(
    spark: SparkSession,
    source: str,
    spec: FeatureSpec = CHURN,
    file_format: str = "parquet",
    options: Options | None = None,
    key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Read a feature table's key columns, features and label. `key_cols` defaults to the row key, if present."""
    df = read_table(spark, source, "feature table", file_format, options)
    if key_cols is None:
        key_cols = [spec.key] if spec.key in df.columns else []
    return require_columns(df, [*key_cols, *spec.columns]).selectExpr(
        *map(sql_name, key_cols), *spec.columns
    )
