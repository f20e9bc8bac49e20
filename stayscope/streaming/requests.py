"""Streaming jobs that score and log prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.clock import utc_day
from stayscope.functions.features import feature_array
from stayscope.functions.sampling import SAMPLE_RATE
from stayscope.operators.requests import (
    RESPONSE_COLUMNS,
    build_responses,
    validate_requests,
    error_message,
    explode_instances,
    predict_requests,
)
from stayscope.operators.scoring import score
from stayscope.operators.traffic import sample_log
from stayscope.sources.daily_log import DailyPartitionedLog
from stayscope.sources.models import load_model
from stayscope.sources.storage import cached, is_file, require_path
from stayscope.sources.tables import PREDICT_REQUESTS, repartition_small_scan
from stayscope.sources.text_files import number_lines, stream_lines
from stayscope.spec import CHURN
from stayscope.streaming.runner import AVAILABLE_NOW, Pace, start, start_deduplicated

_RESPONSE_SCHEMA = (
    "http_status int, error_code string, predictions array<struct<prediction: int, probability_churn: double>>, "
    "response string"
)


def response_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    return DailyPartitionedLog(
        spark, f"{output}/responses", f"request_id bigint, day date, {_RESPONSE_SCHEMA}"
    )


def score_stream(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score incoming requests, loading the model once and writing one response per request.

    An invalid request gets an error response and never fails the stream. Deduplication runs after scoring because
    the results are much smaller than the request bodies.
    """
    loaded_model = load_model(spark, model)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = response_log(batch_df.sparkSession, output)
        log.append(build_responses(batch_df).select(*log.columns), batch_id)

    stream_df = PREDICT_REQUESTS.stream(spark, requests, pace.files_per_batch)
    requests_df = stream_df.select(
        "request_id", utc_day("received_at").alias("day"), "body"
    )
    if is_file(spark, requests):
        requests_df = repartition_small_scan(
            requests_df,
            like=spark.read.schema(PREDICT_REQUESTS.schema).parquet(requests),
        )
    predictions_df = predict_requests(
        validate_requests(requests_df), loaded_model
    ).select("request_id", "day", *RESPONSE_COLUMNS)
    return start_deduplicated(predictions_df, "request_id", write_batch, output, pace)


def file_response_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    return DailyPartitionedLog(
        spark,
        f"{output}/responses",
        f"file_name string, line_no bigint, day date, {_RESPONSE_SCHEMA}",
    )


def refused_line_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    schema = "file_name string, line_no bigint, day date, error_code string, reason string, body string"
    return DailyPartitionedLog(spark, f"{output}/refused", schema)


def score_file_stream(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score text files with one JSON request per line as they arrive in a directory tree.

    Every line, including empty and duplicate lines, gets one response in `<output>/responses`, keyed by
    `file_name` and `line_no` and partitioned by the day its file was written. The text and rejection reason of
    each invalid line go to `<output>/refused`. Files of any size are split across tasks. A file is read as soon as
    it is discovered, so move it into the directory only after it is fully written.
    """
    loaded_model = load_model(spark, model)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        response_sink, rejected_sink = (
            make_log(batch_df.sparkSession, output)
            for make_log in (file_response_log, refused_line_log)
        )
        lines_df = repartition_small_scan(number_lines(batch_df)).withColumnRenamed(
            "line_text", "body"
        )
        rejected_body = when(col("error_code").isNotNull(), col("body")).alias("body")
        predictions_df = predict_requests(
            validate_requests(lines_df), loaded_model
        ).select(
            "file_name",
            "line_no",
            utc_day("landed_at").alias("day"),
            *RESPONSE_COLUMNS,
            rejected_body,
        )
        with cached(predictions_df):
            response_sink.append(
                build_responses(predictions_df).select(*response_sink.columns), batch_id
            )
            rejected_df = predictions_df.filter("error_code IS NOT NULL").withColumn(
                "reason", error_message()
            )
            rejected_sink.append(rejected_df.select(*rejected_sink.columns), batch_id)

    stream_df = stream_lines(
        spark, require_path(spark, requests, "requests"), pace.files_per_batch
    )
    return start(stream_df, write_batch, output, pace)


def instance_log(spark: SparkSession, output: str) -> DailyPartitionedLog:
    schema = (
        "request_id bigint, instance_no int, day date, endpoint string, features array<double>, prediction int, "
        "probability_churn double"
    )
    return DailyPartitionedLog(spark, f"{output}/instances", schema)


def log_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    rate: float = SAMPLE_RATE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Log a deduplicated sample of valid requests, with one row of features and predictions per instance.

    Whole requests are sampled before any body is parsed.
    """
    loaded_model = load_model(spark, model)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = instance_log(batch_df.sparkSession, output)
        scored_df = score(
            explode_instances(
                validate_requests(batch_df), ["request_id", "day", "endpoint"]
            ),
            loaded_model,
        )
        output_df = scored_df.withColumn("features", feature_array(CHURN.names)).select(
            *log.columns
        )
        log.append(output_df, batch_id)

    sampled_df = sample_log(
        PREDICT_REQUESTS.stream(spark, requests, pace.files_per_batch),
        "request_id",
        rate,
    )
    stream_df = sampled_df.select(
        "request_id", utc_day("received_at").alias("day"), "endpoint", "body"
    )
    return start_deduplicated(stream_df, "request_id", write_batch, output, pace)
