"""Label served instances with the churn outcomes reported in the exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stayscope.functions.features import is_complete, is_labelled
from stayscope.operators.asof import asof_join
from stayscope.operators.exports import deduplicate_by_landing_time
from stayscope.operators.traffic import deduplicate_log
from stayscope.spec import CHURN, FeatureSpec


def label_traffic(
    traffic_df: DataFrame, exports_df: DataFrame, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Return each distinct log row with the label known at serving time and the next label reported.

    An export row with a key and a 0/1 label takes effect at its landing time. Only the last complete row before
    each reported label is `trainable`, so each outcome is used once, with features that were known before it.
    """
    label = spec.label.name
    labels_df = deduplicate_by_landing_time(
        exports_df.filter(is_labelled(spec)), [label], spec
    )
    served_df = traffic_df.select(
        "log_id",
        spec.key,
        "ts",
        when(is_complete(spec), col("ts")).alias("complete_at"),
    )
    changes_df = labels_df.selectExpr(spec.key, "landed_at AS ts", label)
    joined_df = asof_join(
        served_df.distinct(),
        changes_df,
        spec.key,
        "ts",
        "log_id",
        look_ahead=["complete_at"],
    )
    is_last_before_label = (
        "coalesce(complete_at_after >= change_after.ts, change_after IS NOT NULL)"
    )
    return joined_df.selectExpr(
        "log_id",
        spec.key,
        "ts",
        f"change_before.{label} AS known_{label}",
        "change_before.ts AS known_at",
        f"change_after.{label} AS next_{label}",
        "change_after.ts AS next_at",
        f"complete_at IS NOT NULL AND {is_last_before_label} AS trainable",
    )


def build_training_table(
    traffic_df: DataFrame, labelled_df: DataFrame, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Build a feature table from the trainable rows: `log_id`, the features as served and the next reported label.

    A customer can appear more than once, so the table has no row key.
    """
    labels_df = labelled_df.filter("trainable").selectExpr(
        "log_id", f"next_{spec.label.name} AS {spec.label.name}"
    )
    # Deduplicate first, so that a redelivered row reaches the join only once.
    served_df = deduplicate_log(
        traffic_df.filter(col(spec.key).isNotNull() & is_complete(spec)).select(
            "log_id", *spec.names
        )
    )
    return served_df.join(labels_df, "log_id").select("log_id", *spec.columns)
