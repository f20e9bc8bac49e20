"""CLI entry point: `python -m stayscope <job> ...`. Arguments and options are derived from each job's signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.operators.service_levels import Limits
from stayscope.plans import (
    backfill,
    gated_releases,
    history,
    ingest,
    monitoring,
    release,
    retraining,
    serving,
    training,
)
from stayscope.session import get_session
from stayscope.sources.tables import Options
from stayscope.streaming import exports, flips, learning, requests, responses, traffic
from stayscope.streaming.runner import Pace

JOBS: tuple[Callable, ...] = (
    release.release,
    gated_releases.release_each_export,
    retraining.retrain_on_drift,
    ingest.load_feature_table,
    ingest.load_uniform_csv,
    ingest.quarantine_bad_lines,
    ingest.upsert_feature_table,
    history.record_feature_versions,
    history.restore_feature_table,
    history.label_served_traffic,
    training.check_training_input,
    training.train_churn_model,
    training.fit_full_model,
    training.train_segment_models,
    training.retrain_and_compare,
    training.training_serving_check,
    serving.score_customers,
    serving.write_requests,
    serving.answer_requests,
    serving.judge_load_tests,
    monitoring.build_baseline,
    monitoring.sample_traffic,
    monitoring.monitor_drift,
    monitoring.monitor_deployments,
    monitoring.judge_summaries,
    backfill.store_daily_summaries,
    backfill.backfill_late_rows,
    exports.ingest_exports,
    learning.update_model_online,
    requests.score_stream,
    requests.score_file_stream,
    requests.log_requests,
    traffic.land_traffic,
    traffic.monitor_stream,
    traffic.track_latest_scores,
    flips.signal_flips,
    responses.watch_service_levels,
)


def _options(text: str) -> Options:
    """Parse reader or writer options given as `key=value,key=value`."""
    return dict(option.split("=", 1) for option in text.split(","))


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Options: _options,
}

# Parameters of these types expand to one option per field.
_OPTION_GROUPS = (Limits, Pace)


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in inspect.signature(function).parameters.values():
        type_ = parameter.annotation
        if isinstance(type_, types.UnionType):
            type_ = typing.get_args(type_)[0]
        if type_ in _OPTION_GROUPS:
            _add_parameters(parser, type_)
        elif type_ in _PARSERS and parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, type=_PARSERS[type_])
        elif type_ in _PARSERS:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option,
                type=_PARSERS[type_],
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_arguments(function: Callable, args: dict) -> dict:
    return {
        name: (
            parameter.annotation(**_build_arguments(parameter.annotation, args))
            if name not in args
            else args[name]
        )
        for name, parameter in inspect.signature(function).parameters.items()
        if name in args or parameter.annotation in _OPTION_GROUPS
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayscope", description="Customer-churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.partition("\n\n")[0]
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Await termination if it returns a streaming query; show the first rows if it returns a DataFrame."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscope").setLevel(logging.INFO)
    result = job(
        spark or get_session(f"stayscope {job.__name__}"), **_build_arguments(job, args)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)
