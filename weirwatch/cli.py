"""Command-line interface with one subcommand per job and one flag per job argument.

Parameter defaults are overridden by ``--params FILE``, and then by flags such as
``--prepare.test-share``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weirwatch import config
from weirwatch.plans import (
    drift_check,
    evaluate,
    prepare,
    registry,
    retrain,
    score,
    stages,
    train,
)
from weirwatch.plans.backtest import backtest, metrics_by_label_day
from weirwatch.queries.catalogue import QUERIES
from weirwatch.session import build_session
from weirwatch.sources import captures, models, store
from weirwatch.streaming import (
    alerts,
    ingest,
    notifications,
    scoring,
    series,
    serve,
    silences,
)
from weirwatch.streaming.drift import buffer_recent_flows, track_drift_windows


def run_query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of standard tables and optionally save the result."""
    if name not in QUERIES:
        raise ValueError(f"no query {name}; choose from {', '.join(sorted(QUERIES))}")
    result_df = QUERIES[name](spark, data_dir)
    return store.replace_table(result_df, out_dir) if out_dir else result_df


def show_table(spark: SparkSession, path: str) -> DataFrame:
    """Show the current rows of a job's output table."""
    return store.read_table(spark, path)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "scan": captures.scan_captures,
    "prepare": prepare.prepare_captures,
    "train": train.train_and_select,
    "tune-depth": train.tune_depth,
    "evaluate": evaluate.evaluate_model,
    "rebuild": stages.rebuild,
    "best-runs": train.publish_best_runs,
    "backtest": backtest,
    "daily-metrics": metrics_by_label_day,
    "gate": evaluate.quality_gate,
    "register": registry.promote_model,
    "import-registry": registry.import_versions,
    "promote": registry.promote_latest_runs,
    "describe": models.describe_model,
    "score-calls": score.score_calls,
    "explain-calls": score.explain_calls,
    "score-captures": score.score_captures,
    "score-flows": score.score_flows,
    "baseline": drift_check.store_baseline,
    "drift": drift_check.check_instances,
    "retrain": retrain.retrain_on_drift,
    "stream-captures": ingest.ingest_captures,
    "stream-calls": scoring.score_call_stream,
    "stream-flows": scoring.score_stream,
    "stream-buffers": buffer_recent_flows,
    "stream-drift": track_drift_windows,
    "stream-outcomes": series.track_class_outcomes,
    "stream-dashboard": series.track_dashboard,
    "stream-request-rates": series.track_request_rates,
    "stream-prediction-totals": series.track_prediction_totals,
    "stream-prediction-rates": series.track_prediction_rates,
    "stream-latency": series.track_hourly_latency,
    "stream-late-requests": series.track_late_requests,
    "stream-silences": silences.track_silences,
    "stream-alerts": alerts.track_alerts,
    "stream-latency-states": alerts.track_latency_states,
    "stream-notifications": notifications.send_notifications,
    "serve": serve.serve_and_retrain,
    "query": run_query,
    "show": show_table,
}

_SECTIONS = {
    field_type: name
    for name, field_type in typing.get_type_hints(config.Params).items()
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a model fails the quality gate, 2 for invalid input."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirwatch").setLevel(logging.INFO)
    job = COMMANDS[options["command"]]
    try:
        arguments = _build_job_arguments(job, options)
        result_df = job(build_session(options["master"]), **arguments)
    except (FileNotFoundError, models.ModelUnavailable, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if result_df is not None:
        result_df.show(options["show_rows"], truncate=80)
    return int(job is evaluate.quality_gate and not result_df.first().passed)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weirwatch", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--params", dest="params_file", metavar="FILE", help="TOML parameters"
        )
        subparser.add_argument("--show-rows", type=int, default=20, metavar="N")
        for parameter in _get_job_parameters(job):
            arg_type = parameter.annotation
            default = parameter.default
            if dataclasses.is_dataclass(arg_type):
                _add_section(
                    subparser,
                    default,
                    [_SECTIONS[arg_type]] if arg_type in _SECTIONS else [],
                )
            else:
                _add_flag(subparser, parameter.name, arg_type, default)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_section(
    parser: argparse.ArgumentParser, defaults: object, path: list[str]
) -> None:
    for name, field_type in typing.get_type_hints(type(defaults)).items():
        if dataclasses.is_dataclass(field_type):
            _add_section(parser, getattr(defaults, name), [*path, name])
        else:
            _add_flag(
                parser, ".".join([*path, name]), field_type, getattr(defaults, name)
            )


def _add_flag(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    nargs = "+" if typing.get_origin(arg_type) is Sequence else None
    arg_type, *_ = typing.get_args(arg_type) or [arg_type]
    value_kwargs = {
        "type": arg_type,
        "metavar": arg_type.__name__.upper(),
        "nargs": nargs,
    }
    required = default is inspect.Parameter.empty
    parser.add_argument(
        "--" + name.replace("_", "-"),
        dest=name,
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {default}",
        **(
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else value_kwargs
        ),
    )


def _build_job_arguments(job: Callable, options: dict) -> dict:
    path = options["params_file"]
    params = config.load_params(path) if path else config.Params()
    for name, value in options.items():
        if "." in name:
            for part in reversed(name.split(".")):
                value = {part: value}
            params = config.apply_overrides(params, value)

    arguments = {}
    for parameter in _get_job_parameters(job):
        if parameter.annotation is config.Params:
            arguments[parameter.name] = params
        elif parameter.annotation in _SECTIONS:
            arguments[parameter.name] = getattr(params, _SECTIONS[parameter.annotation])
        elif parameter.name in options:
            arguments[parameter.name] = options[parameter.name]
    return arguments
