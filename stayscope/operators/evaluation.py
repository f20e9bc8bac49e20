"""Model evaluation metrics on the labelled rows of a feature table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    struct,
    try_divide,
)

from stayscope.functions.features import is_usable
from stayscope.functions.scoring import (
    log_loss,
    margin,
    predicted_class,
    probability,
    probability_bin,
)
from stayscope.model import Model
from stayscope.operators.ordering import with_running_totals, with_rank
from stayscope.operators.scoring import with_margin, with_margins
from stayscope.operators.segments import segment_totals
from stayscope.sources.storage import create_local_df
from stayscope.spec import CHURN, SEGMENT_COLUMNS, FeatureSpec


def _filter_labelled_rows(table: DataFrame, spec: FeatureSpec) -> DataFrame:
    return table.filter(is_usable(spec)).withColumn("label", col(spec.label.name))


def _fill_missing_models(
    results: DataFrame, models: Sequence[Model], count_cols: list[str]
) -> DataFrame:
    """Ensure every model has a row, with zero counts if there was nothing to score."""
    model_ids = create_local_df(
        results.sparkSession, [(model.model_id,) for model in models], "model_id bigint"
    )
    return model_ids.join(results, "model_id", "left").fillna(0, count_cols)


def accuracy(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return a single row with the fraction of rows whose `prediction` equals the label."""
    return scored_df.agg(
        avg((col("prediction") == col(label_col)).cast("double")).alias("accuracy")
    )


def evaluate_predictions(
    scored_df: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute row count, mean log loss and accuracy per group from the `margin` column."""
    z, y = col("margin"), col(label_col)
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        avg(log_loss(z, y)).alias("log_loss"),
        avg((predicted_class(z) == y).cast("double")).alias("accuracy"),
    )


def compare_models(
    table: DataFrame,
    champion: Model,
    challenger: Model,
    weight_col: str,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Return one row of metrics each for the champion ("newest") and the challenger ("retrained").

    The challenger wins only if its log loss is strictly lower. `weight_col` holds each row's frequency weight.
    """
    y, weight = col("label"), col(weight_col)

    def compute_metrics(model: Model) -> Column:
        z = margin(model)
        n_correct = F.sum((predicted_class(z) == y).cast("int") * weight)
        return struct(
            (F.sum(log_loss(z, y) * weight) / F.sum(weight)).alias("loss"),
            (n_correct / F.sum(weight)).alias("accuracy"),
        )

    metrics = _filter_labelled_rows(table, spec).agg(
        coalesce(F.sum(weight), lit(0)).alias("n"),
        compute_metrics(champion).alias("old"),
        compute_metrics(challenger).alias("new"),
    )
    return metrics.withColumn(
        "better", expr("coalesce(new.loss < old.loss, false)")
    ).selectExpr(
        "stack(2, 'newest', n, old.loss, old.accuracy, NOT better, 'retrained', n, new.loss, new.accuracy, better)"
        " AS (candidate, n_rows, log_loss, accuracy, winner)"
    )


def accuracy_by_model(
    table: DataFrame, models: Sequence[Model], spec: FeatureSpec = CHURN
) -> DataFrame:
    """Compute each model's accuracy alongside the majority-class accuracy."""
    results = (
        with_margins(_filter_labelled_rows(table, spec), models, spec)
        .groupBy("model_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(predicted_class(col("margin")) == col("label")).alias("n_correct"),
            F.sum("label").alias("n_churned"),
        )
        .selectExpr(
            "model_id",
            "n_rows",
            "n_correct",
            "n_correct / n_rows AS accuracy",
            "greatest(n_churned, n_rows - n_churned) / n_rows AS majority_accuracy",
        )
    )
    return _fill_missing_models(results, models, ["n_rows", "n_correct"])


def area_under_curve(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    loss: Column | None = None,
) -> DataFrame:
    """Compute exact ROC AUC per group: the fraction of positive-negative pairs that `score_col` ranks correctly.

    Running totals avoid a pairwise join: the positives at each distinct score are credited with all lower-scored
    negatives and half of the tied ones. `mean_loss` is the mean of `loss`, if given.
    """
    score_counts = scored_df.groupBy(*group_cols, score_col).agg(
        F.sum(label_col).alias("positives"),
        F.sum(1 - col(label_col)).alias("negatives"),
        F.sum(lit(None).cast("double") if loss is None else loss).alias("loss"),
    )
    return (
        with_running_totals(score_counts, group_cols, [score_col], ["negatives"])
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            expr(
                "try_divide(sum(positives * (negatives_upto - negatives / 2)), double(sum(positives)) * sum(negatives))"
            ).alias("auc"),
            expr("sum(loss) / sum(positives + negatives)").alias("mean_loss"),
        )
    )


def auc_by_model(
    table: DataFrame, models: Sequence[Model], spec: FeatureSpec = CHURN
) -> DataFrame:
    """Compute each model's exact ROC AUC and log loss."""
    scored_df = with_margins(_filter_labelled_rows(table, spec), models, spec)
    results = area_under_curve(
        scored_df,
        ["model_id"],
        "margin",
        "label",
        log_loss(col("margin"), col("label")),
    )
    renamed_df = results.toDF("model_id", "n_churned", "n_stayed", "auc", "log_loss")
    return _fill_missing_models(renamed_df, models, ["n_churned", "n_stayed"])


def calibration(
    table: DataFrame, models: Sequence[Model], spec: FeatureSpec = CHURN
) -> DataFrame:
    """Compute mean predicted probability and observed churn rate per model in ten equal-width probability bins."""
    return (
        with_margins(_filter_labelled_rows(table, spec), models, spec)
        .withColumn("p", probability(col("margin")))
        .groupBy("model_id", probability_bin(col("p")).alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("n_churned"),
            avg("p").alias("mean_probability"),
            avg("label").alias("churn_rate"),
        )
    )


def confusion_matrix(
    table: DataFrame,
    model: Model,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision and recall per segment, with subtotals across all dimensions."""
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = {
        name: expr(f"count_if(int(margin > 0) = {predicted} AND label = {actual})")
        for name, (predicted, actual) in outcomes.items()
    }
    totals = segment_totals(
        with_margin(_filter_labelled_rows(table, spec), model),
        segment_cols,
        counts,
        every_direction=True,
    )
    return totals.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS churn_precision",
        "try_divide(tp, tp + fn) AS churn_recall",
    )


def cutoff_sweep(
    table: DataFrame, model: Model, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Compute precision, recall and F1 at each cutoff from 1% to 99%, flagging rows with a higher probability."""
    # Bucket each row by the highest cutoff it exceeds, which is either the nearest cutoff or the one below.
    nearest_cutoff = floor(col("p") * 100 + 0.5)
    highest_exceeded_cutoff = nearest_cutoff - (col("p") <= nearest_cutoff / 100).cast(
        "int"
    )
    cutoff_counts = (
        _filter_labelled_rows(table, spec)
        .withColumn("p", probability(margin(model)))
        .groupBy(highest_exceeded_cutoff.alias("passed"))
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_churned"))
    )
    placeholder_df = create_local_df(
        table.sparkSession,
        [(0, 0, 0)],
        "passed bigint, n_rows bigint, n_churned bigint",
    )
    return (
        cutoff_counts.unionByName(placeholder_df)
        .withColumn("cutoff_pct", expr("explode(sequence(1, 99))"))
        .groupBy("cutoff_pct")
        .agg(
            expr("sum(if(passed >= cutoff_pct, n_rows, 0))").alias("n_flagged"),
            expr("sum(if(passed >= cutoff_pct, n_churned, 0))").alias("n_caught"),
            F.sum("n_churned").alias("n_churned"),
        )
        .selectExpr(
            "cutoff_pct",
            "n_flagged",
            "n_caught",
            "try_divide(n_caught, n_flagged) AS churn_precision",
            "try_divide(n_caught, n_churned) AS churn_recall",
            "try_divide(2 * n_caught, n_flagged + n_churned) AS f1",
        )
    )


def decile_lift(table: DataFrame, model: Model, spec: FeatureSpec = CHURN) -> DataFrame:
    """Compute churn rate, lift and cumulative share of churners per exact decile. Decile 1 has the highest risk."""
    scored_df = _filter_labelled_rows(table, spec).select(
        spec.key, "label", (-margin(model)).alias("safety")
    )
    deciles = (
        with_rank(scored_df, [], ["safety", spec.key])
        .groupBy(
            "group_size",
            expr("int(10 * (rank - 1) div group_size) + 1").alias("decile"),
        )
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_churned"))
    )
    global_window = Window.partitionBy("group_size")
    total_churned = F.sum("n_churned").over(global_window)
    churn_rate = col("n_churned") / col("n_rows")
    return deciles.select(
        "decile",
        "n_rows",
        "n_churned",
        churn_rate.alias("churn_rate"),
        try_divide(churn_rate, total_churned / col("group_size")).alias("lift"),
        try_divide(
            F.sum("n_churned").over(global_window.orderBy("decile")), total_churned
        ).alias("captured_share"),
    )
