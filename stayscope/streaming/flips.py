"""Emit a signal whenever a customer's predicted class changes (a flip).

An out-of-order row can create, move or retract a flip, so tracking only each customer's latest class is not
enough. Every scored row is stored with a link to its predecessor. New rows are deduplicated and then linked to
the customer's latest row from the state store. The history is read only for customers with out-of-order rows.
Its files are sorted by customer, so predicate pushdown skips other customers' Parquet pages as well as earlier
timestamps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.clock import is_late, utc_day
from stayscope.functions.features import is_complete
from stayscope.operators.joins import lookup_join, build_pruning_filter
from stayscope.operators.ordering import with_previous
from stayscope.operators.scoring import score
from stayscope.sources.daily_log import DailyPartitionedLog
from stayscope.sources.models import load_model
from stayscope.sources.storage import cached, is_broadcastable, materialize
from stayscope.sources.tables import TRAFFIC_LOG
from stayscope.sources.versioned import VersionedTable
from stayscope.streaming.last_rows import get_previous_row_per_key
from stayscope.streaming.runner import AVAILABLE_NOW, Pace, start
from stayscope.streaming.seen_keys import StreamDeduplicator

_ORDER_COLUMNS = ("ts", "log_id")
_SCORE_COLUMNS = ("prediction", "probability_churn")
_ROW_COLUMNS = ("customer_id", *_ORDER_COLUMNS, *_SCORE_COLUMNS)
_SCORED_SCHEMA = "ts timestamp, log_id bigint, prediction int, probability_churn double"
_IS_FLIP = "coalesce(prediction != previous.prediction, false)"


def flip_signals_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of emitted signals. A signal invalidated by late data is re-emitted as `retracted`."""
    schema = (
        "log_id bigint, customer_id bigint, ts timestamp, previous_log_id bigint, prediction int, "
        "probability_churn double, retracted boolean"
    )
    return VersionedTable(spark, f"{output}/flips", schema, ["log_id"])


def read_current_flips(spark: SparkSession, output: str) -> DataFrame:
    return (
        flip_signals_table(spark, output)
        .read()
        .filter("NOT retracted")
        .drop("retracted")
    )


def _link_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    """Return the log of rows and their predecessors. A row is appended again whenever its predecessor changes."""
    schema = f"customer_id bigint, {_SCORED_SCHEMA}, previous struct<{_SCORED_SCHEMA}>, day date"
    return DailyPartitionedLog(spark, f"{output}/links", schema, order=("customer_id",))


def signal_flips(
    spark: SparkSession,
    traffic: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit a signal for each complete, on-time row whose predicted class differs from the customer's previous one."""
    deduplicator = StreamDeduplicator(output, "log_id", pace.remember_hours)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with deduplicator.first_deliveries(batch_df) as df:
            update_links_and_signals(
                df.filter("last IS NULL").select(*_ROW_COLUMNS),
                df.filter("last IS NOT NULL").select("last.*"),
                batch_id,
            )

    def update_links_and_signals(
        new_df: DataFrame, latest_df: DataFrame, batch_id: int
    ) -> None:
        session = new_df.sparkSession
        link_log = _link_log(session, output)
        if link_log.days():
            linked_df = _link_into_history(new_df, latest_df, link_log, batch_id)
        else:
            linked_df = _with_previous_score(new_df).withColumns(
                {"is_known": lit(False), "signalled": lit(False)}
            )
        with cached(linked_df):
            changed_df = linked_df.filter("NOT is_known")
            flip_signals_table(session, output).upsert(
                _build_flip_signals(changed_df), batch_id
            )
            link_log.append(
                changed_df.withColumn("day", utc_day("ts")).select(*link_log.columns),
                batch_id,
            )

    traffic_df = TRAFFIC_LOG.stream(spark, traffic, pace.files_per_batch)
    valid_df = traffic_df.filter(
        col("customer_id").isNotNull() & is_complete() & ~is_late()
    )
    scored_df = score(valid_df, load_model(spark, model)).select(*_ROW_COLUMNS)
    state_df = get_previous_row_per_key(scored_df.withColumn("ts", unix_micros("ts")))
    state_struct_df = state_df.withColumn("ts", timestamp_micros("ts")).select(
        struct(*_ROW_COLUMNS).alias("last")
    )
    deduplicated_df = deduplicator.without_recent_copies(
        scored_df.withColumn("day", utc_day("ts"))
    )
    return start(
        deduplicated_df.unionByName(state_struct_df, allowMissingColumns=True),
        write_batch,
        output,
        pace,
    )


def _with_previous_score(df: DataFrame) -> DataFrame:
    return with_previous(df, ["customer_id"], _ORDER_COLUMNS, _SCORE_COLUMNS)


def _link_into_history(
    new_df: DataFrame,
    latest_df: DataFrame,
    link_log: DailyPartitionedLog,
    batch_id: int,
) -> DataFrame:
    """Link new rows, and the stored rows that follow them, to their predecessors. `is_known` flags links that are
    already stored, and `signalled` flags rows that were previously emitted as flips."""
    min_ts_df = new_df.groupBy("customer_id").agg(F.min("ts").alias("since"))
    latest_df = materialize(latest_df.join(min_ts_df, "customer_id"))
    # Skip the history lookup for customers whose new rows all follow their latest stored row.
    out_of_order_df = latest_df.filter("ts >= since").select("customer_id", "since")
    first_day, min_ts_micros = out_of_order_df.agg(
        F.min(utc_day("since")), F.min(unix_micros("since"))
    ).first()
    recent_df = link_log.read(
        [day for day in link_log.days() if first_day and day >= first_day],
        before=batch_id,
    )
    pruning_filter = build_pruning_filter(out_of_order_df, "customer_id") & (
        col("ts") >= timestamp_micros(lit(min_ts_micros or 0))
    )
    matched_df = lookup_join(
        recent_df.filter(pruning_filter),
        out_of_order_df,
        "customer_id",
        is_broadcastable(out_of_order_df),
    )
    stored_df = materialize(matched_df.filter("ts >= since"))

    # The anchor (the last row before `since`) is either a stored row's predecessor or the customer's latest row.
    anchors_df = (
        stored_df.select("customer_id", "since", "previous.*")
        .unionByName(latest_df)
        .filter("ts < since")
    )
    to_link_df = new_df.unionByName(stored_df.select(*_ROW_COLUMNS)).withColumn(
        "is_anchor", lit(False)
    )
    linked_df = _with_previous_score(
        to_link_df.unionByName(
            anchors_df.selectExpr(*_ROW_COLUMNS, "true AS is_anchor")
        ).distinct()
    )

    # Rows are insert-only, so a link never reverts to an earlier value and matching any stored version is enough.
    link = struct("previous.log_id")
    known_links_df = stored_df.groupBy("log_id").agg(
        collect_set(link).alias("known_links"),
        expr(f"bool_or({_IS_FLIP})").alias("signalled"),
    )
    return (
        linked_df.filter("NOT is_anchor")
        .join(known_links_df, "log_id", "left")
        .withColumn(
            "is_known", coalesce(array_contains("known_links", link), lit(False))
        )
        .drop("is_anchor", "known_links")
    )


def _build_flip_signals(changed_df: DataFrame) -> DataFrame:
    return changed_df.filter(f"{_IS_FLIP} OR signalled").selectExpr(
        "log_id",
        "customer_id",
        "ts",
        "previous.log_id AS previous_log_id",
        *_SCORE_COLUMNS,
        f"NOT {_IS_FLIP} AS retracted",
    )
