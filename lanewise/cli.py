"""Command-line interface: ``python -m lanewise JOB... --data FOLDER [--output FOLDER] [--live]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from lanewise.catalog import JOBS, manages_own_tables, run_job
from lanewise.config import (
    DEFAULT_CONFIG,
    DEFAULT_MOTION,
    Feed,
    JobConfig,
    MotionParams,
)
from lanewise.plans.inputs import shared_stages
from lanewise.session import build_session
from lanewise.sources.publishing import publish
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.scratch import get_job_folder
from lanewise.sources.snapshots import store_as


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named jobs and preview each result. Exit on a missing or unknown job name."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        config = config_from_args(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    spark = build_session(" ".join(["lanewise", *args.jobs]), args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    with (
        shared_stages(spark, args.data, config.motion)
        if args.share_stages
        else nullcontext()
    ):
        for job_name in args.jobs:
            result_df = run_job(spark, job_name, args.data, config)
            if not manages_own_tables(job_name):
                result_df = _write_and_publish(result_df, job_name, config)
            print(job_name)
            result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, listing the available jobs in the help epilog."""
    jobs_help = "\n".join(
        f"  {name:28}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="lanewise",
        description="Run a highway telemetry job.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help="the jobs to run"
    )
    parser.add_argument(
        "--data", default=".", help="folder that holds the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", help="folder for results, tables, models and checkpoints"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--log-level", default="WARN", metavar="LEVEL", help="of Spark's own log"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--share-stages",
        action="store_true",
        help="cache steps, trips and the like, for running many batch jobs at once",
    )
    parser.add_argument(
        "--publish",
        nargs="+",
        metavar="KEY=VALUE",
        help="also send the results to format=..., with path=..., key=... and options",
    )

    streaming = parser.add_argument_group("streaming")
    streaming.add_argument(
        "--live", action="store_true", help="keep running after the backlog"
    )
    streaming.add_argument(
        "--console", action="store_true", help="print summaries after each batch"
    )
    streaming.add_argument(
        "--feed",
        nargs="+",
        action="append",
        default=[],
        metavar=("TABLE", "KEY=VALUE"),
        help="stream TABLE from elsewhere: path=..., format=... and options of that format",
    )
    _add_numeric_argument(
        streaming, DEFAULT_CONFIG, "trigger_s", "seconds between live batches"
    )
    _add_numeric_argument(
        streaming, DEFAULT_CONFIG, "lateness_s", "allowed lateness of reports"
    )
    _add_numeric_argument(
        streaming,
        DEFAULT_CONFIG,
        "incident_lateness_s",
        "allowed lateness of log entries",
    )

    motion = parser.add_argument_group("motion analysis")
    _add_numeric_argument(motion, DEFAULT_MOTION, "window_s", "length of a window")
    _add_numeric_argument(
        motion, DEFAULT_MOTION, "slide_s", "seconds between window starts"
    )
    _add_numeric_argument(
        motion,
        DEFAULT_MOTION,
        "max_speed",
        "cells per second above which it is speeding",
    )
    _add_numeric_argument(
        motion, DEFAULT_MOTION, "risk_time_s", "how far ahead positions are projected"
    )
    return parser


def config_from_args(args: argparse.Namespace) -> JobConfig:
    """Validate the parsed arguments and build the job configuration."""
    if args.live and len(args.jobs) > 1:
        raise ValueError("a live job never ends, so --live takes only one")
    feeds = {table: _parse_feed(settings) for table, *settings in args.feed}
    if not feeds.keys() <= TABLE_SCHEMAS.keys():
        raise ValueError(f"--feed takes one of the tables {', '.join(TABLE_SCHEMAS)}")
    return JobConfig(
        output=args.output,
        live=args.live,
        trigger_s=args.trigger_s,
        lateness_s=args.lateness_s,
        incident_lateness_s=args.incident_lateness_s,
        console=args.console,
        publish=_parse_feed(args.publish) if args.publish else None,
        feeds=feeds,
        motion=MotionParams(
            args.window_s, args.slide_s, args.max_speed, args.risk_time_s
        ),
    )


def _write_and_publish(
    result_df: DataFrame, job_name: str, config: JobConfig
) -> DataFrame:
    """Write and publish a batch job's result as configured, computing it only once."""
    if not (config.output or config.publish):
        return result_df
    stored_df = store_as(
        result_df, get_job_folder(result_df.sparkSession, config, f"results/{job_name}")
    )
    if config.publish:
        publish(stored_df, config.publish)
    return stored_df


def _add_numeric_argument(
    group, defaults: JobConfig | MotionParams, name: str, help_text: str
) -> None:
    default = getattr(defaults, name)
    group.add_argument(
        "--" + name.replace("_", "-"),
        type=type(default),
        default=default,
        metavar="N",
        help=f"{help_text} (default {default:g})",
    )


def _parse_feed(settings: Sequence[str]) -> Feed:
    if not all("=" in setting for setting in settings):
        raise ValueError("--feed and --publish take settings of the form KEY=VALUE")
    options = dict(setting.split("=", 1) for setting in settings)
    fields = {
        name: options.pop(name) for name in ("path", "format", "key") if name in options
    }
    return Feed(**fields, options=options)
