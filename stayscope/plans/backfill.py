"""Daily feature summaries, computed from on-time traffic and backfilled with late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from stayscope.functions.clock import is_late
from stayscope.operators.traffic import deduplicate_log, value_summaries, with_day
from stayscope.sources.daily_log import DailyPartitionedLog
from stayscope.sources.storage import cached
from stayscope.sources.tables import TRAFFIC_LOG
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN

_KEY_COLUMNS = ["day", "feature"]
_STATS_SCHEMA = "struct<n: bigint, total: double, lo: double, hi: double>"


def _summary_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the summary table. Late stats have their own column, so a backfill overwrites rather than increments."""
    schema = f"day date, feature string, on_time {_STATS_SCHEMA}, late {_STATS_SCHEMA}"
    return VersionedTable(spark, f"{output}/summaries", schema, _KEY_COLUMNS)


def _read_deduplicated_traffic(
    spark: SparkSession, traffic: str, late: bool
) -> DataFrame:
    traffic_df = TRAFFIC_LOG.read(spark, traffic).filter(
        is_late() if late else ~is_late()
    )
    return deduplicate_log(
        with_day(traffic_df).select("log_id", "day", *CHURN.names)
    ).drop("n_deliveries")


def _set_part(
    table: VersionedTable, part: str, traffic_df: DataFrame, version: int
) -> None:
    """Upsert the daily stats of `traffic_df` into the `part` column (`on_time` or `late`).

    A day's rows are append-only, so stats with an unchanged count are identical and are not rewritten.
    """
    stats_df = value_summaries(traffic_df).select(
        *_KEY_COLUMNS, struct("n", "total", "lo", "hi").alias("figures")
    )
    changed_df = stats_df.join(table.read(before=version), _KEY_COLUMNS, "left").filter(
        f"NOT figures.n <=> {part}.n"
    )
    table.upsert(changed_df.withColumn(part, col("figures")).drop("figures"), version)


def store_daily_summaries(spark: SparkSession, traffic: str, output: str) -> None:
    """Summarise the rows that were logged on time. `traffic` must contain complete days."""
    table = _summary_table(spark, output)
    _set_part(
        table,
        "on_time",
        _read_deduplicated_traffic(spark, traffic, late=False),
        table.next_version(),
    )


def backfill_late_rows(spark: SparkSession, traffic: str, output: str) -> None:
    """Merge the late rows of `traffic` into the stored summaries. Days without late rows are left unchanged.

    Late rows are first appended to a deduplicated log, from which the late stats of the affected days are
    recomputed. Rows can therefore arrive across several runs, be replayed, or follow an interrupted run.
    """
    table = _summary_table(spark, output)
    late_log = DailyPartitionedLog(
        spark, f"{output}/late_rows", f"log_id bigint, day date, {CHURN.features_ddl}"
    )
    with cached(_read_deduplicated_traffic(spark, traffic, late=True)) as late_df:
        days = [day for (day,) in late_df.select("day").distinct().collect()]
        late_log.append_new(late_df, "log_id", days)
    if days:
        _set_part(table, "late", late_log.read(days), table.next_version())


def read_daily_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Return on-time and late counts, the mean before and after backfill, and the min and max per day and feature."""
    counts = {
        "n_on_time": expr("coalesce(on_time.n, 0)"),
        "n_late": expr("coalesce(late.n, 0)"),
    }
    return (
        _summary_table(spark, output)
        .read()
        .withColumns(counts)
        .selectExpr(
            *_KEY_COLUMNS,
            *counts,
            "on_time.total / on_time.n AS mean_before",
            "try_divide(coalesce(on_time.total, 0) + coalesce(late.total, 0), n_on_time + n_late) AS mean_after",
            "least(on_time.lo, late.lo) AS lo",
            "greatest(on_time.hi, late.hi) AS hi",
        )
    )
