"""Test query plan properties that matter at scale, and code paths that only run on large inputs."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from stayscope.operators import percentiles, requests
from stayscope.operators.evaluation import decile_lift
from stayscope.operators.fitting import fit_logistic
from stayscope.operators.joins import salted_join
from stayscope.operators.split import _number_copies, stratified_split
from stayscope.queries import (
    evaluation,
    ingest,
    ingest_sql,
    monitoring,
    scoring,
    scoring_sql,
    service_levels,
    service_levels_sql,
)
from stayscope.queries import requests as request_queries
from stayscope.sources import storage
from stayscope.sources.storage import is_broadcastable
from stayscope.sources.tables import CUSTOMER_FEATURES, PREDICT_REQUESTS
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows


def get_physical_plan(df) -> str:
    """Return the physical plan before adaptive query execution, without truncating long expressions."""
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 5, nullif(id, 7)) AS key", "id"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "id * 2 AS twice")
    assert salted_join(fact_df, lookup_df, "key", how).orderBy("id").collect() == (
        fact_df.join(lookup_df, "key", how).orderBy("id").collect()
    )
    assert salted_join(fact_df.limit(0), lookup_df, "key", how).isEmpty()


@pytest.mark.usefixtures("many_ranges")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(9000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 5, id) AS key", "id"
    )
    joined_df = salted_join(
        fact_df, spark.range(9000).selectExpr("id AS key").hint("merge"), "key"
    )
    assert (
        joined_df.select("key", spark_partition_id().alias("task"))
        .distinct()
        .filter("key = 5")
        .count()
        >= 4
    )


def test_broadcast_row_limit_is_inclusive(spark):
    assert is_broadcastable(spark.range(storage.MAX_BROADCAST_ROWS))
    assert not is_broadcastable(spark.range(storage.MAX_BROADCAST_ROWS + 1))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingest.load_feature_table, ingest_sql.LOADED_FEATURES),
        (scoring.score_traffic_as_deployed, scoring_sql.TRAFFIC_AS_DEPLOYED),
        (service_levels.slo_by_deployment, service_levels_sql.SLO_BY_DEPLOYMENT),
    ],
    ids=["exports", "traffic", "responses"],
)
def test_results_match_sql_when_lookup_exceeds_broadcast_limit(
    spark, odd_data, monkeypatch, query, sql
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 2)
    assert_matches_sql(query(spark, odd_data), odd_data, sql)


def test_heavily_duplicated_row_is_exploded_across_partitions(spark):
    numbered_df = _number_copies(spark.range(800_000).selectExpr("1 AS value"))
    partition_sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800_000 and max(partition_sizes) <= 200_000


@pytest.mark.parametrize(
    "query",
    [
        request_queries.request_feature_check,
        request_queries.request_instances,
        request_queries.score_request_instances,
        request_queries.caller_error_report,
    ],
    ids=lambda query: query.__name__,
)
def test_request_parsing_and_feature_extraction_are_not_repeated(
    spark, odd_data, query
):
    plan = get_physical_plan(query(spark, odd_data))
    # One parse for every body, plus one in the fallback branch for the few that may exceed a parser limit.
    assert plan.count("parseJson") == 2 and plan.count("ArrowEvalPython") == 1
    assert plan.count("Customer_Value,VariantType") == 1
    assert plan.count("RLIKE(lambda") == 1


def test_request_validation_avoids_shuffle_and_limits_udf_to_long_unparsed_bodies(
    spark, odd_data
):
    plan = get_physical_plan(
        requests.validate_requests(PREDICT_REQUESTS.read_from(spark, odd_data))
    )
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    main_branch, fallback_branch = plan.split("FileScan")[:2]
    assert "Union" in main_branch and "Python" not in main_branch
    assert re.search(
        r"ArrowEvalPython.*Filter isnull\(_document.*octet_length\(body#\d+\)",
        fallback_branch,
        re.DOTALL,
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_data):
    assert re.search(
        r"WindowGroupLimit .*100, Partial",
        get_physical_plan(scoring.top_value_at_risk(spark, odd_data)),
    )


def test_deployments_are_broadcast_and_traffic_is_shuffled_once(spark, odd_data):
    plan = get_physical_plan(scoring.score_traffic_as_deployed(spark, odd_data))
    assert "SortMergeJoin" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*log_id", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        evaluation.model_auc,
        evaluation.risk_decile_lift,
        service_levels.latency_percentiles,
        request_queries.build_batched_requests,
        monitoring.feature_ks_distance,
        monitoring.prediction_drift,
        monitoring.endpoint_feature_gap,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(spark, odd_data, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(query(spark, odd_data)),
    )


def test_all_models_are_evaluated_in_one_scan(spark, odd_data):
    assert (
        get_physical_plan(evaluation.model_accuracy(spark, odd_data)).count("FileScan")
        == 1
    )


def test_scan_prunes_unused_columns(spark, odd_data):
    plan = get_physical_plan(service_levels.error_rate_hourly(spark, odd_data))
    assert (
        "ReadSchema: struct<endpoint:string,sent_at:timestamp,http_status:int>" in plan
    )


@pytest.mark.usefixtures("many_ranges")
def test_results_are_unchanged_by_task_retries(spark, odd_data):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise ConnectionError("made-up failure")

    stable_df = CUSTOMER_FEATURES.read_from(spark, odd_data).repartition(3)
    flaky_df = stable_df.mapInArrow(fail_first_attempt, stable_df.schema)
    model = fit_logistic(stable_df).model
    assert fit_logistic(flaky_df).model.coefficients == pytest.approx(
        model.coefficients
    )
    assert_same_rows(
        collect_rows(decile_lift(flaky_df, model)),
        collect_rows(decile_lift(stable_df, model)),
    )
    assert_same_rows(
        *(
            collect_rows(stratified_split(df, "churn", None))
            for df in (flaky_df, stable_df)
        )
    )


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("limit", [0, 30])
def test_percentiles_match_sql_when_some_or_all_groups_are_range_partitioned(
    spark, odd_data, monkeypatch, limit
):
    monkeypatch.setattr(percentiles, "LOCAL_SORT_VALUES", limit)
    assert_matches_sql(
        service_levels.judge_load_tests(spark, odd_data),
        odd_data,
        service_levels_sql.SLO_BY_RUN,
    )
    result_df = service_levels.latency_percentiles(spark, odd_data)
    assert_matches_sql(result_df, odd_data, service_levels_sql.LATENCY_PERCENTILES)
