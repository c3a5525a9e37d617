"""Command-line interface: ``python -m wavelift <job> --sources DIR --store DIR --wave N``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wavelift import jobs, models, reports
from wavelift.jobs.migration import AmbiguousMatchError, Migration
from wavelift.session import build_session
from wavelift.settings import CURRENT_WAVE, Options, Settings
from wavelift.sources.external import ExternalTable, SchemaError
from wavelift.sources.store import ConcurrentWriteError
from wavelift.streaming import monitors, overdue, stages
from wavelift.streaming.runner import Pace, read_feed

BATCH_JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (jobs, reports, models)
    for name in package.__all__
}

# Maps each streaming job to the tables it reads as input streams.
STREAMING_JOBS: dict[Callable, tuple[str, ...]] = {
    stages.stage_services_continuously: ("whitelist",),
    stages.hold_open_orders: ("order_items",),
    stages.confirm_continuously: ("load_acks",),
    monitors.count_acks: ("load_acks",),
    monitors.announce_completions: ("load_acks",),
    monitors.follow_names: ("customer_names",),
    overdue.watch_overdue: ("whitelist", "load_acks"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wavelift").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        if arguments.job in STREAMING_JOBS:
            _start_stream(spark, arguments).awaitTermination()
        else:
            _run_batch(spark, arguments)
    except (AmbiguousMatchError, ConcurrentWriteError, SchemaError) as error:
        print(f"wavelift: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wavelift", description="Move subscribers in waves."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*BATCH_JOBS.values(), *STREAMING_JOBS):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        _add_settings_arguments(
            command,
            changes_tables=job in STREAMING_JOBS or job.__name__ in jobs.__all__,
        )
        if job in STREAMING_JOBS:
            _add_stream_arguments(command, STREAMING_JOBS[job])
        else:
            _add_batch_arguments(command, job)
    return parser


def _add_settings_arguments(
    command: argparse.ArgumentParser, changes_tables: bool
) -> None:
    add = command.add_argument
    add("--sources", required=True, metavar="DIR", help="the input folder")
    add(
        "--store",
        required=changes_tables,
        metavar="DIR",
        help="where written tables live",
    )
    add("--wave", required=changes_tables, type=int, default=CURRENT_WAVE)
    add(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    add(
        "--run-id",
        default=Settings.run_id,
        help="the same id restarts, a new one reruns",
    )
    option_names = [field.name for field in dataclasses.fields(Options)]
    add(
        "--option",
        action="append",
        default=[],
        choices=option_names,
        help="may be repeated",
    )
    add(
        "--external",
        type=Path,
        metavar="JSON",
        help="a file that names inputs kept elsewhere",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job-specific parameters that follow the session, input directory and settings."""
    return list(inspect.signature(job).parameters.values())[3:]


def _add_batch_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    command.add_argument(
        "--output", metavar="DIR", help="a new folder for the result, as Parquet"
    )
    for parameter in _get_job_parameters(job):
        default = parameter.default
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=default,
            type=type(default) if isinstance(default, int | float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            help=f"default: {default}",
        )


def _add_stream_arguments(
    command: argparse.ArgumentParser, tables: Sequence[str]
) -> None:
    for table in tables:
        option = f"--{table.replace('_', '-')}-feed"
        command.add_argument(
            option, required=True, metavar="DIR", help=f"where {table} files land"
        )
    command.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )
    command.add_argument(
        "--state-partitions", type=int, help="default: at least one per core"
    )


def _build_settings(arguments: argparse.Namespace) -> Settings:
    external_config = (
        json.loads(arguments.external.read_text()) if arguments.external else {}
    )
    names_spec = external_config.get("remote_names")

    def parse_tables(specs: Sequence[dict]) -> tuple[ExternalTable, ...]:
        return tuple(ExternalTable(**spec) for spec in specs)

    return Settings(
        wave=arguments.wave,
        run_time=arguments.run_time,
        store_dir=arguments.store,
        run_id=arguments.run_id,
        options=Options(**dict.fromkeys(arguments.option, True)),
        remote_names=ExternalTable(**names_spec) if names_spec else None,
        ack_tables=parse_tables(external_config.get("ack_tables", ())),
        inputs={
            name: parse_tables(specs)
            for name, specs in external_config.get("inputs", {}).items()
        },
    )


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_kwargs = {
        p.name: getattr(arguments, p.name) for p in _get_job_parameters(arguments.job)
    }
    result_df = arguments.job(
        spark, arguments.sources, _build_settings(arguments), **job_kwargs
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _start_stream(spark: SparkSession, arguments: argparse.Namespace) -> StreamingQuery:
    tables = STREAMING_JOBS[arguments.job]
    input_streams = [
        read_feed(spark, getattr(arguments, f"{table}_feed"), table) for table in tables
    ]
    migration = Migration(spark, arguments.sources, _build_settings(arguments))
    return arguments.job(
        *input_streams, migration, Pace(arguments.interval, arguments.state_partitions)
    )
