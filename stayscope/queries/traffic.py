"""Queries that ingest and profile the traffic log of served instances."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.traffic import (
    estimate_distinct_customers,
    frequent_instances,
    quantile_estimates,
)
from stayscope.plans.backfill import (
    backfill_late_rows,
    read_daily_summaries,
    store_daily_summaries,
)
from stayscope.plans.monitoring import sample_traffic
from stayscope.sources.storage import make_unique_path
from stayscope.sources.tables import TRAFFIC_LOG
from stayscope.streaming.traffic import delivery_stats_table, land_traffic


def traffic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10% sample of the traffic log used for monitoring."""
    sample_df = sample_traffic(
        spark, TRAFFIC_LOG.path_in(data_dir), make_unique_path(spark, "traffic_sample")
    )
    return sample_df.select("log_id", "ts", "endpoint", "customer_id")


def traffic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traffic stream and return stored, late and duplicate row counts per day and endpoint."""
    output_path = make_unique_path(spark, "traffic")
    land_traffic(spark, TRAFFIC_LOG.path_in(data_dir), output_path).awaitTermination()
    return delivery_stats_table(spark, output_path).read()


def late_row_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily feature summaries from on-time rows, then backfill them with late-arriving rows."""
    traffic_path = TRAFFIC_LOG.path_in(data_dir)
    output_path = make_unique_path(spark, "daily_summaries")
    store_daily_summaries(spark, traffic_path, output_path)
    backfill_late_rows(spark, traffic_path, output_path)
    return read_daily_summaries(spark, output_path)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each numeric feature to track distribution shifts."""
    return quantile_estimates(TRAFFIC_LOG.read_from(spark, data_dir))


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's distinct customer count per day and over the trailing week."""
    return estimate_distinct_customers(TRAFFIC_LOG.read_from(spark, data_dir))


def frequent_instances_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily heavy hitters: frequently repeated instances, such as test payloads, that distort drift metrics."""
    return frequent_instances(TRAFFIC_LOG.read_from(spark, data_dir))
