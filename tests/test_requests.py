"""Test request validation against Python's JSON parser, and round trips of requests built from rows."""

import json
import math
import random
import re

import pytest

from stayscope import CHURN, Model
from stayscope.functions import json_limits
from stayscope.operators.requests import (
    build_batched_requests,
    build_requests,
    build_responses,
    validate_requests,
    explode_instances,
    find_ignored_keys,
    predict_requests,
)
from stayscope.operators.responses import CHECKS, check_responses
from stayscope.plans import serving
from stayscope.queries import requests
from stayscope.queries.common_sql import COMPLETE, FEATURES
from stayscope.queries.requests_sql import PREDICTION_RESPONSES
from stayscope.sources.storage import create_local_df
from stayscope.sources.tables import CHURN_MODELS, CUSTOMER_FEATURES, PREDICT_REQUESTS
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows
from tests.odd_tables import (
    EDGE_CASE_BODIES,
    EDGE_CASE_RESPONSES,
    WEIGHTS,
    make_instance_json,
    request,
)

MODEL = Model(tuple(CHURN.names), WEIGHTS, 0.1)


def number(value) -> float | None:
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = float(value)
    return (
        float(value)
        if isinstance(value, (bool, float)) and math.isfinite(value)
        else None
    )


def outcome(body: str | None) -> tuple[str | None, list | None]:
    """Validate one request in plain Python and return the expected error code or feature vectors."""

    def reject_constant(token):
        raise ValueError(token)

    try:
        document = json.loads(
            body or "", parse_int=float, parse_constant=reject_constant
        )
    except ValueError:
        return "malformed_json", None
    if not isinstance(document, dict) or "instances" not in document:
        return "invalid_envelope", None
    if not isinstance(document["instances"], list):
        return "invalid_instances", None
    items = [item if isinstance(item, dict) else {} for item in document["instances"]]
    if any(all(name not in item for item in items) for name in CHURN.json_names):
        return "missing_feature", None
    vectors = [[number(item.get(name)) for name in CHURN.json_names] for item in items]
    return (
        ("invalid_value", None)
        if any(None in vector for vector in vectors)
        else (None, vectors)
    )


def generate_corrupted_bodies(count: int) -> list[str]:
    """Corrupt valid request bodies by deleting, replacing or inserting one or two characters."""
    rng = random.Random(5)
    bodies = []
    for _ in range(count):
        text = request(
            *(
                make_instance_json(Age=rng.choice(("30", '"30"', "true", "-1.5e2")))
                for _ in range(rng.randint(1, 2))
            )
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.choice(
                (
                    rng.randrange(len(text) + 1),
                    len(text) - rng.randrange(4),
                    rng.randrange(18),
                )
            )
            inserted = rng.choice(("", *'{}[]",:.-+eE01 \t\n\\/#x\x00\xa0é'))
            text = text[:index] + inserted + text[index + rng.randrange(2) :]
        bodies.append(text)
    return bodies


def collect_responses(spark, bodies, model=MODEL) -> list[dict]:
    requests_df = create_local_df(spark, list(enumerate(bodies)), "id int, body string")
    return collect_rows(
        build_responses(
            predict_requests(validate_requests(requests_df), model)
        ).orderBy("id")
    )


def test_validation_matches_strict_json_parser(spark):
    bodies = [*EDGE_CASE_BODIES, *generate_corrupted_bodies(4000)]
    rows = collect_responses(spark, bodies)
    for row in rows:
        assert (
            row["error_code"],
            None if row["error_code"] else row["vectors"],
        ) == outcome(row["body"]), row["body"]
    assert len({row["error_code"] for row in rows}) == 6


def test_pathological_bodies_do_not_fail_job(spark):
    """Stress the parser with deep nesting, very large payloads and unusual keys."""
    deeply_nested = "[" * 900 + "]" * 900
    unterminated = "[" * 200_000
    expected_errors = {
        request(make_instance_json(note=deeply_nested)): None,
        request(make_instance_json(Age=deeply_nested)): "invalid_value",
        request(
            make_instance_json(
                note=f'"{"x" * 3_000_000}"',
                **{"\\ud800": "1", "\\ud801": "2", "\\u0000": "3"},
            )
        ): None,
        request(make_instance_json(**{f"extra_{i}": "1" for i in range(5000)})): None,
        request(make_instance_json(Age=f'"{"1" * 100_000}x"')): "invalid_value",
        request(*[make_instance_json()] * 20_000): None,
        request(make_instance_json(note=unterminated)): "malformed_json",
    }
    assert [
        row["error_code"] for row in collect_responses(spark, list(expected_errors))
    ] == list(expected_errors.values())


def test_error_response_lists_missing_or_invalid_features(spark):
    bodies = [
        request(make_instance_json(Age=None, Status=None)),
        request(make_instance_json(Complains='"yes"')),
        "{",
    ]
    assert [
        (row["http_status"], json.loads(row["response"]))
        for row in collect_responses(spark, bodies)
    ] == [
        (400, {"error": "Features are missing: Status, Age"}),
        (500, {"error": "Not every instance gives a number for: Complains"}),
        (500, {"error": "The body is not valid JSON"}),
    ]


def test_overflowing_terms_with_opposite_signs_yield_valid_probability(spark):
    model = Model(tuple(CHURN.names), (5.0, -4.0, *[0.0] * 11), 0.0)
    extreme_instances = [
        make_instance_json(Call_Failure="1.7e308", Complains="1.7e308"),
        make_instance_json(Call_Failure="1e308", Complains="1.7e308"),
    ]
    (row,) = collect_responses(
        spark,
        [
            request(
                *extreme_instances,
                make_instance_json(Call_Failure="0"),
                make_instance_json(Call_Failure="1e-30"),
            )
        ],
        model,
    )
    assert [tuple(prediction.values()) for prediction in row["predictions"]] == [
        (1, 1.0),
        (0, 0.0),
        (0, 0.5),
        (1, 0.5),
    ]


def test_job_writes_responses_and_quarantines_rejected_requests(
    spark, odd_data, tmp_path
):
    serving.answer_requests(
        spark,
        PREDICT_REQUESTS.path_in(odd_data),
        CHURN_MODELS.path_in(odd_data),
        str(tmp_path),
    )
    responses = collect_rows(spark.read.parquet(f"{tmp_path}/responses"))
    rejected_by_id = {
        row["request_id"]: row
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/refused"))
    }
    assert set(rejected_by_id) == {
        row["request_id"] for row in responses if row["http_status"] != 200
    }
    for row in responses:
        if rejection := rejected_by_id.get(row["request_id"]):
            assert json.loads(row["response"]) == {"error": rejection["reason"]}
            assert rejection["body"] == EDGE_CASE_BODIES[row["request_id"]]
        else:
            assert json.loads(row["response"]) == {"predictions": row["predictions"]}


def test_streaming_json_responses_match_reference_sql(spark, data_dir):
    rows = collect_rows(requests.answer_request_stream(spark, data_dir))
    for row in rows:
        response = json.loads(row.pop("response"))
        if row["http_status"] == 200:
            assert response == {"predictions": row["predictions"]}
        else:
            assert list(response) == ["error"] and response["error"]
    assert_same_rows(
        rows,
        fetch_sql_rows(
            data_dir, f"SELECT * EXCLUDE (error_code) FROM ({PREDICTION_RESPONSES})"
        ),
    )


def load_complete_instances(data_dir) -> dict[int, dict]:
    rows = fetch_sql_rows(
        data_dir,
        f"SELECT customer_id, {FEATURES} FROM customer_features WHERE {COMPLETE} ORDER BY 1",
    )
    return {
        row.pop("customer_id"): dict(zip(CHURN.json_names, row.values()))
        for row in rows
    }


def test_built_requests_match_source_rows(spark, data_dir):
    bodies = {
        row["customer_id"]: json.loads(row["body"])
        for row in collect_rows(requests.build_requests(spark, data_dir))
    }
    assert bodies == {
        key: {"instances": [values]}
        for key, values in load_complete_instances(data_dir).items()
    }
    assert {type(body["instances"][0]["Age"]) for body in bodies.values()} == {int}


def test_built_requests_are_written_one_per_line(spark, odd_data, tmp_path):
    requests_df = serving.write_requests(
        spark, CUSTOMER_FEATURES.path_in(odd_data), str(tmp_path / "out")
    )
    lines = [
        line
        for file in (tmp_path / "out").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(row.body for row in requests_df.collect())


def test_doubles_round_trip_without_precision_loss(spark):
    rng = random.Random(6)
    values = [5e-324, 1.7976931348623157e308, 2e23, 0.1 + 0.2]
    values += [rng.random() * 10 ** rng.randint(-20, 20) for _ in range(3000)]
    rows = [(key, *[1] * 12, value, 0) for key, value in enumerate(values)]
    features_df = create_local_df(spark, rows, CUSTOMER_FEATURES.schema)
    instances_df = explode_instances(
        validate_requests(build_requests(features_df).select("customer_id", "body")),
        ["customer_id"],
    )
    assert [
        row.customer_value for row in instances_df.orderBy("customer_id").collect()
    ] == values


@pytest.mark.usefixtures("many_ranges")
def test_batches_are_full_consecutive_and_complete(spark, data_dir):
    instances = load_complete_instances(data_dir)
    expected = []
    for plan in {values["Tariff_Plan"] for values in instances.values()}:
        keys = [
            key for key, values in instances.items() if values["Tariff_Plan"] == plan
        ]
        for batch_no, start in enumerate(range(0, len(keys), 100)):
            batch = keys[start : start + 100]
            expected.append(
                (
                    plan,
                    batch_no,
                    len(batch),
                    batch,
                    {"instances": [instances[key] for key in batch]},
                )
            )
    batches = (
        requests.build_batched_requests(spark, data_dir)
        .orderBy("tariff_plan", "batch_no")
        .collect()
    )
    assert [(*row[:4], json.loads(row.body)) for row in batches] == sorted(
        expected, key=lambda batch: batch[:2]
    )


def test_batch_size_must_be_positive(spark, odd_data):
    with pytest.raises(ValueError, match="batch"):
        build_batched_requests(
            CUSTOMER_FEATURES.read_from(spark, odd_data), batch_size=0
        )


def test_valid_bodies_exceeding_parser_limits_are_scored(spark):
    oversized = [
        make_instance_json(extra="1" * 1001),
        make_instance_json(extra="[" * 1000 + "]" * 1000),
        make_instance_json(extra='{"a":' * 50_000 + "1" + "}" * 50_000),
        make_instance_json(extra='"' + "x" * 21_000_000 + '"'),
        make_instance_json(**{"k" * 60_000: "1"}),
        make_instance_json(Age="30." + "0" * 1100),
        make_instance_json(Age='"30.' + "0" * 21_000_000 + '"'),
    ]
    invalid = [
        make_instance_json(Age="1" * 1001),
        make_instance_json(extra="[" * 1000 + "]" * 999),
        make_instance_json(extra="0" * 1001),
    ]
    bodies = map(request, [make_instance_json(Age="30"), *oversized, *invalid])
    requests_df = create_local_df(spark, list(enumerate(bodies)), "id int, body string")
    predictions_df = predict_requests(validate_requests(requests_df), MODEL).select(
        "id", "error_code", "predictions"
    )
    baseline, *rest = sorted(predictions_df.collect())
    assert [row.predictions for row in rest[: len(oversized)]] == [
        baseline.predictions
    ] * len(oversized)
    assert [row.error_code for row in rest[len(oversized) :]] == [
        "invalid_value",
        "malformed_json",
        "malformed_json",
    ]


def test_fallback_parser_matches_strict_json_parser():
    fragments = ["[]", "[,]", "[1,]", "{}", '{"a"}', "1 2", "[}", " "]
    for body in [
        *generate_corrupted_bodies(5000),
        *filter(None, EDGE_CASE_BODIES),
        *fragments,
    ]:
        rewritten = json_limits.truncate_nesting(body)
        assert (rewritten is None) == (outcome(body)[0] == "malformed_json"), body
        assert outcome(rewritten) == outcome(body), body


def too_deep(body: str) -> str:
    """Prepend a field to the JSON object that exceeds the nesting limit of Spark's parser."""
    return f'{{"note": {"[" * 1000}{"]" * 1000}, {body[1:]}'


def test_oversized_and_regular_bodies_produce_same_results(spark):
    def collect_regular_and_oversized(bodies, transform) -> list[list[dict]]:
        object_bodies = [body for body in bodies if body and body.startswith('{"')]
        row_sets = (
            list(enumerate(texts))
            for texts in (object_bodies, map(too_deep, object_bodies))
        )
        dfs = (
            create_local_df(spark, rows, "request_id int, body string")
            for rows in row_sets
        )
        return [collect_rows(transform(df).drop("body")) for df in dfs]

    def predict(df):
        return predict_requests(validate_requests(df), MODEL).drop("vectors")

    assert_same_rows(
        *collect_regular_and_oversized(
            [*EDGE_CASE_BODIES, *generate_corrupted_bodies(500)], predict
        )
    )
    assert_same_rows(
        *collect_regular_and_oversized(
            EDGE_CASE_BODIES,
            lambda df: find_ignored_keys(df.selectExpr("*", "'app' AS caller")),
        )
    )
    check_results = collect_regular_and_oversized(
        EDGE_CASE_RESPONSES,
        lambda df: check_responses(df.selectExpr("*", "200 AS http_status")).select(
            "request_id", *CHECKS
        ),
    )
    assert_same_rows(*check_results)


def test_oversized_keys_are_reported_without_truncation(spark):
    keys = {"k" * 60_000: None, "k" * 60_000 + "2": None, "_" * 60_000 + "age": "Age"}
    rows = [(1, "app", request(make_instance_json(**dict.fromkeys(keys, "1"))))]
    ignored_keys_df = find_ignored_keys(
        create_local_df(spark, rows, "request_id int, caller string, body string")
    )
    assert {
        row.instance_key: row.near_feature for row in ignored_keys_df.collect()
    } == keys
