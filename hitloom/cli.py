"""Command-line interface with one subcommand per job. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from hitloom.plans import (
    analysis,
    ingest,
    modeling,
    preprocess,
    reporting,
    updates,
    workflow,
)
from hitloom.queries import catalog
from hitloom.session import build_session
from hitloom.sources.scratch import removed_afterwards
from hitloom.streaming import jobs as streams
from hitloom.streaming.feeds import Feed

JOBS = (
    workflow.run_all,
    workflow.run_stage,
    catalog.run_query,
    ingest.export_visits,
    ingest.load_exports,
    ingest.export_csv,
    ingest.hand_over_events,
    ingest.publish_events,
    preprocess.preprocess,
    preprocess.load_landing_folder,
    preprocess.clean_export,
    preprocess.quarantine_export,
    preprocess.report_quality,
    preprocess.build_sessions,
    updates.merge_late_hits,
    updates.refresh_sessions,
    updates.compact_table,
    analysis.analyze_journeys,
    analysis.profile_users,
    analysis.segment_users,
    analysis.segment_profiles,
    analysis.reassign_segments,
    analysis.describe_features,
    analysis.detect_anomalies,
    analysis.score_anomalies,
    reporting.session_report,
    reporting.funnel_report,
    modeling.build_modeling_table,
    modeling.encode_sessions,
    modeling.train_models,
    modeling.backtest_model,
    modeling.evaluate_scores,
    modeling.explain_model,
    modeling.score_events,
    streams.stream_clean_hits,
    streams.stream_sessions,
    streams.stream_hourly_traffic,
    streams.stream_funnel,
    streams.stream_transitions,
    streams.stream_user_behavior,
    streams.stream_outlier_alerts,
)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` that can be set from the command line."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        p
        for p in parameters
        if p.default is p.empty
        or type(p.default) in (bool, int, float, str)
        or _is_string_tuple(p)
    ]


def _is_string_tuple(parameter: inspect.Parameter) -> bool:
    return parameter.annotation == tuple[str, ...]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    elif _is_string_tuple(parameter):
        subparser.add_argument(
            flag,
            nargs="+",
            default=default,
            metavar="NAME",
            help=f"default: {' '.join(default)}",
        )
    else:
        subparser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    if parameter.annotation is Feed:
        subparser.add_argument(
            "--files-per-batch", type=int, default=Feed.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help='keep running, with a batch every so often, such as "1 minute"',
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="hitloom", description="Clickstream and session analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the first rows of each table",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and list its output tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hitloom").setLevel(logging.INFO)
    job_kwargs = {}
    for parameter in _get_cli_parameters(args.job):
        value = getattr(args, parameter.name)
        is_feed = parameter.annotation is Feed
        job_kwargs[parameter.name] = (
            Feed(value, args.files_per_batch, args.interval) if is_feed else value
        )
    spark = build_session(args.master)
    with removed_afterwards(spark):
        for name, df in args.job(spark, **job_kwargs).items():
            print(name)
            if args.show and df is not None:
                df.show(args.show)
