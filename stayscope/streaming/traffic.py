"""Streaming jobs that process the traffic log of served instances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.clock import is_late
from stayscope.functions.features import is_complete
from stayscope.functions.sampling import SAMPLE_RATE
from stayscope.functions.scoring import predicted_class, probability
from stayscope.operators.baseline import attribution_sum, summarize_features
from stayscope.operators.scoring import with_margin
from stayscope.operators.traffic import sample_log, with_day
from stayscope.sources.baselines import load_baseline, summary_table
from stayscope.sources.daily_log import DailyPartitionedLog
from stayscope.sources.models import load_model
from stayscope.sources.tables import TRAFFIC_LOG
from stayscope.sources.versioned import VersionedTable
from stayscope.streaming.runner import AVAILABLE_NOW, Pace, start, start_deduplicated
from stayscope.streaming.seen_keys import StreamDeduplicator

_LOG_SCHEMA = f"{TRAFFIC_LOG.schema}, day date"


def ingested_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    return DailyPartitionedLog(spark, f"{output}/log", _LOG_SCHEMA)


def delivery_stats_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "day date, endpoint string, n_stored bigint, n_late bigint, n_copies bigint, first_ts timestamp, "
        "last_ts timestamp"
    )
    return VersionedTable(spark, f"{output}/deliveries", schema, ["day", "endpoint"])


def land_traffic(
    spark: SparkSession, traffic: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest each instance exactly once, partitioned by day, and count late and duplicate deliveries."""
    deduplicator = StreamDeduplicator(output, "log_id", pace.remember_hours)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = ingested_log(batch_df.sparkSession, output)
        with deduplicator.first_deliveries(batch_df) as deduped_df:
            is_new = col("is_new")
            deliveries_df = deduped_df.select(
                "day",
                "endpoint",
                is_new.cast("bigint").alias("n_stored"),
                (is_new & is_late()).cast("bigint").alias("n_late"),
                when(is_new, -1).otherwise(1).alias("n_copies"),
                col("ts").alias("first_ts"),
                col("ts").alias("last_ts"),
            )
            stats_table = delivery_stats_table(deduped_df.sparkSession, output)
            stats_table.accumulate(
                deliveries_df, batch_id, first_ts=F.min, last_ts=F.max
            )
            log.append(deduped_df.filter(is_new).selectExpr(*log.columns), batch_id)

    # Every delivery adds 1 to the duplicate count. First deliveries appear again in the union and subtract 1.
    stream_df = with_day(TRAFFIC_LOG.stream(spark, traffic, pace.files_per_batch))
    all_deliveries_df = stream_df.select(
        "day", "endpoint", "ts", lit(False).alias("is_new")
    )
    new_rows_df = deduplicator.without_recent_copies(stream_df).withColumn(
        "is_new", lit(True)
    )
    return start(
        new_rows_df.unionByName(all_deliveries_df, allowMissingColumns=True),
        write_batch,
        output,
        pace,
    )


def daily_summaries_table(spark: SparkSession, output: str) -> VersionedTable:
    return summary_table(spark, f"{output}/summaries")


def late_arrivals_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    return DailyPartitionedLog(spark, f"{output}/late", _LOG_SCHEMA)


def monitor_stream(
    spark: SparkSession,
    traffic: str,
    baseline: str,
    model: str,
    output: str,
    rate: float = SAMPLE_RATE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain daily histograms and attribution sums of sampled traffic, in the format the drift operators expect.

    Late-arriving sampled rows are written to `<output>/late` for backfilling.
    """
    loaded_model = load_model(spark, model)
    baseline_stats = load_baseline(spark, baseline).stats.require_values()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        summaries_df = summarize_features(
            batch_df.filter(~is_late()), ["day"], baseline_stats
        )
        attributions_df = summaries_df.withColumn(
            "attribution_sum", attribution_sum(loaded_model)
        )
        daily_summaries_table(session, output).accumulate(attributions_df, batch_id)
        late_arrivals_log(session, output).append(batch_df.filter(is_late()), batch_id)

    sampled_df = sample_log(
        TRAFFIC_LOG.stream(spark, traffic, pace.files_per_batch), rate=rate
    )
    return start_deduplicated(with_day(sampled_df), "log_id", write_batch, output, pace)


def latest_scores_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "customer_id bigint, log_id bigint, ts timestamp, prediction int, probability_churn double"
    return VersionedTable(spark, f"{output}/scores", schema, ["customer_id"])


def track_latest_scores(
    spark: SparkSession,
    traffic: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the score of each customer's latest complete row, regardless of arrival order.

    State is one small row per customer. The running maximum lets each task pre-aggregate a hot key
    to one row before the shuffle, and stale or duplicate rows have no effect.
    """
    stream_df = TRAFFIC_LOG.stream(spark, traffic, pace.files_per_batch)
    valid_df = stream_df.filter(col("customer_id").isNotNull() & is_complete())
    latest_margin = col("latest.margin")
    updates_df = (
        with_margin(valid_df, load_model(spark, model))
        .groupBy("customer_id")
        .agg(F.max(struct("ts", "log_id", "margin")).alias("latest"))
        .select(
            "customer_id",
            "latest.log_id",
            "latest.ts",
            predicted_class(latest_margin).alias("prediction"),
            probability(latest_margin).alias("probability_churn"),
        )
    )
    return start(
        updates_df,
        latest_scores_table(spark, output).upsert,
        output,
        pace,
        mode="update",
    )
