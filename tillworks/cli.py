"""The command line. A scheduler needs nothing but these commands and their exit status.

All lasting data of one shop lies below `--root`. Each location can also be given on its own.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillworks import commands
from tillworks.plans.compaction import TARGET_FILE_BYTES
from tillworks.registry import discover_queries
from tillworks.session import build_session
from tillworks.sinks.archive import RECORDS_PER_FILE
from tillworks.sinks.database import READ_PARTITIONS
from tillworks.sources.record_log import FILES_PER_BATCH
from tillworks.steps import StepsFailed
from tillworks.streaming.facts import WRITE_INTERVAL_SECONDS
from tillworks.streaming.runner import Pace

_parse_date = dt.date.fromisoformat


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status: 0 if all went well, 1 if a step or check failed."""
    options = build_parser().parse_args(arguments)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        succeeded = options.command(
            commands.Invocation(spark or build_session(), options)
        )
    except StepsFailed as failure:
        commands.print_outcomes(failure.outcomes)
        return 1
    return 1 if succeeded is False else 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="command")
    choices.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add(
        command: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        added = choices.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        added.set_defaults(command=command)
        for add_options in (_locations, *option_groups):
            add_options(added)
        return added

    add(commands.load_static, _delivery, _retries)
    add(commands.publish, _delivery)
    add(commands.daily, _delivery, _retries)
    add(commands.merge_catalog, _delivery)
    add(commands.import_tables).add_argument(
        "folder", help="holds one <table>.parquet per entity"
    )
    add(commands.rebuild_facts)
    add(commands.dashboard)

    stream = add(commands.stream, _streaming)
    stream.add_argument(
        "--write-seconds",
        type=float,
        default=WRITE_INTERVAL_SECONDS,
        help="time between fact writes",
    )
    stream.add_argument(
        "--dashboard",
        action="store_true",
        help="refresh the dashboard after each write",
    )
    ingest = add(commands.ingest, _streaming)
    ingest.add_argument(
        "--source",
        required=True,
        metavar="FILE",
        help="JSON that describes the producer's stream",
    )
    ingest.add_argument(
        "--name",
        default="producer",
        help="tells this producer's offsets from those of others",
    )
    ingest.add_argument(
        "--land",
        action="store_true",
        help="also land the log, where `stream` is not running",
    )
    add(commands.track, _streaming).add_argument(
        "table", choices=commands.STREAMING_TABLE_JOBS
    )
    add(commands.watch, _streaming).add_argument(
        "--rows", type=int, default=20, help="records shown per batch"
    )

    replay = add(commands.replay)
    replay.add_argument("--first-day", type=_parse_date, required=True)
    replay.add_argument("--last-day", type=_parse_date, required=True)
    add(commands.compact).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size to aim for"
    )
    add(commands.superseded)

    add(commands.check).add_argument(
        "--tolerated-share", type=float, default=0.05, help="of records, per rule"
    )
    add(commands.reconcile)
    add(commands.sql, _output).add_argument("statement")
    query = add(commands.query, _output)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    return parser


def _locations(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("locations")
    group.add_argument(
        "--root",
        required=True,
        help="the folder below which the locations lie unless given",
    )
    group.add_argument("--tables", help="the landed and catalog tables")
    group.add_argument("--log", help="the folder of the record log")
    group.add_argument(
        "--broker",
        metavar="FILE",
        help="JSON that describes a log in a message broker instead",
    )
    group.add_argument("--archive", help="the archived feeds and staged exports")
    group.add_argument("--checkpoint", help="the checkpoint of the stream")
    group.add_argument("--warehouse", help="a folder or a JDBC address")
    group.add_argument(
        "--connection",
        metavar="FILE",
        help="JSON with the JDBC properties, such as user and password",
    )
    group.add_argument(
        "--jdbc-class", metavar="NAME", help="the class of the JDBC driver"
    )
    group.add_argument(
        "--readers",
        type=int,
        default=READ_PARTITIONS,
        help="the most tasks that read a database table",
    )
    group.add_argument(
        "--table-name",
        action="append",
        default=[],
        metavar="USUAL=OWN",
        help="another name for a warehouse table",
    )
    group.add_argument(
        "--records-per-file",
        type=int,
        default=RECORDS_PER_FILE,
        help="the most in an archive file",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most log files in a batch",
    )


def _delivery(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--csv",
        required=True,
        metavar="FOLDER",
        help="holds the delivered <entity>.csv files",
    )
    parser.add_argument(
        "--date",
        type=_parse_date,
        required=True,
        help="the day of the delivery; a rerun gives the same",
    )


def _retries(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--retries", type=int, default=1, help="how often a failed step is tried again"
    )
    parser.add_argument(
        "--retry-seconds", type=float, default=300, help="the wait before a retry"
    )


def _streaming(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=Pace.trigger_seconds,
        help="time between batches",
    )
    parser.add_argument(
        "--run-seconds",
        type=float,
        default=Pace.max_run_seconds,
        help="when to stop; 0 means never",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="work off what is there, then stop"
    )


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print when there is no output folder",
    )
