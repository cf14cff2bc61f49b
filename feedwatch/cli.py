"""Command-line interface for running the monitor and other jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwatch.operators.publishing import DeliveryError, Route
from feedwatch.plans.catalog import Job, jobs, run_jobs
from feedwatch.plans.chain import load_merge_sweep
from feedwatch.plans.monitor import Monitor, load_sweep_tables
from feedwatch.plans.storage import ReceiptArchive, load_exports
from feedwatch.session import build_session
from feedwatch.settings import CONTROL_QUEUE, GRACE_DAYS, SweepSettings
from feedwatch.sources.database import Database
from feedwatch.sources.schemas import TABLE_SCHEMAS, RECEIPTS_SCHEMA, conform_to_schema
from feedwatch.sources.senders import RetryingSender, SqsSender, folder_queues
from feedwatch.sources.stored import StoredTable
from feedwatch.sources.tables import Source, Tables, load_catalog_tables, load_tables
from feedwatch.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if message delivery failed."""
    arguments = _build_parser().parse_args(argv)
    if arguments.verbose:
        logging.basicConfig(
            level=logging.INFO, format="%(asctime)s %(name)s: %(message)s"
        )
    spark = spark or build_session(arguments.master)
    try:
        with scratch_scope(spark):
            arguments.command(spark, arguments)
    except DeliveryError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_sweep(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = SweepSettings(
        arguments.clock, arguments.grace_days, arguments.overdue_only, arguments.grain
    )
    if url := arguments.sqs_url:
        route = Route(arguments.queue, url, url.endswith(".fifo"))
        sender = _create_sqs_sender()
    else:
        route = Route(arguments.queue, arguments.queue)
        sender = folder_queues(spark, arguments.output)
    print(
        f"sweeping at {settings.clock.isoformat()}; pass that as --clock to resume this sweep"
    )
    monitor = Monitor(spark, arguments.output, sender, route)
    tables = _resolve_tables(
        spark, arguments, partial(load_sweep_tables, consistent=arguments.snapshot)
    )
    print(f"{monitor.sweep(tables, settings).count()} event(s) published")


def _resolve_tables(
    spark: SparkSession,
    arguments: argparse.Namespace,
    read_database: Callable[[Database], Tables] = Database.tables,
) -> Tables:
    """Load each table from its ``--table`` override, defaulting to the first configured source."""
    sources: dict[str, Source] = {}
    if arguments.input:
        sources["input"] = arguments.input
    if arguments.catalog:
        sources["catalog"] = load_catalog_tables(spark, arguments.catalog)
    if arguments.jdbc:
        sources["jdbc"] = read_database(
            Database(spark, arguments.jdbc, arguments.jdbc_schema)
        )
    overrides = dict(override.partition("=")[::2] for override in arguments.table)
    if (
        not sources
        or overrides.keys() - TABLE_SCHEMAS.keys()
        or set(overrides.values()) - sources.keys()
    ):
        sys.exit(
            "give --input, --catalog or --jdbc; --table must pair a table with one of those"
        )
    default_source = next(iter(sources))
    return load_tables(
        spark,
        {name: sources[overrides.get(name, default_source)] for name in TABLE_SCHEMAS},
    )


def _load_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the four metadata tables from the CSV exports at INPUT/<table> into typed tables."""
    profile = load_exports(spark, arguments.input, arguments.output)
    profile.select("table_name", "row_count", "rejected_rows").distinct().show()


def _load_receipts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add new receipts from the Parquet data at INPUT to the archive partitioned by arrival day."""
    receipts = conform_to_schema(spark.read.parquet(arguments.input), RECEIPTS_SCHEMA)
    ReceiptArchive(spark, arguments.output).load(receipts)


def _run_chain(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the CSV exports at INPUT/<table>, merge the Parquet CHANGES, sweep and publish."""
    changes = spark.read.parquet(arguments.changes)
    published = load_merge_sweep(
        spark, arguments.input, changes, arguments.output, arguments.clock
    )
    print(f"{published.count()} event(s) published")


def _list_expired(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List directories not needed by a stored table's latest versions, without deleting them."""
    for directory in StoredTable(spark, arguments.path, StructType()).expired(
        arguments.versions
    ):
        print(directory)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    def save_or_show(result: DataFrame) -> None:
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(truncate=60)

    job_params = inspect.signature(arguments.job).parameters
    job_kwargs = {
        name: value for name, value in vars(arguments).items() if name in job_params
    }
    try:
        save_or_show(
            arguments.job(spark, _resolve_tables(spark, arguments), **job_kwargs)
        )
    except DeliveryError as error:
        save_or_show(error.sends)
        raise


def _run_jobs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run jobs with their defaults, and store each result under OUTPUT/<job>/result."""
    run_jobs(
        spark,
        arguments.names,
        _resolve_tables(spark, arguments),
        arguments.output,
        arguments.clock,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedwatch", description="Monitor recurring data feeds."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every write to a stored table"
    )
    subparsers = parser.add_subparsers(required=True)
    _add_sweep_arguments(
        subparsers.add_parser("sweep", help="run both checks and publish every finding")
    )

    def add_command(
        name: str, command: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    add_command("load-exports", _load_exports, "--input", "--output")
    add_command("load-receipts", _load_receipts, "--input", "--output")
    _add_clock_argument(
        add_command("load-merge-sweep", _run_chain, "--input", "--changes", "--output")
    )
    add_command("list-expired", _list_expired, "--path").add_argument(
        "--versions", type=int, default=1
    )
    run_several_parser = add_command("run-several", _run_jobs, "--output")
    run_several_parser.add_argument("names", nargs="+", choices=jobs(), metavar="JOB")
    _add_source_arguments(run_several_parser)
    _add_clock_argument(run_several_parser)

    run_parser = subparsers.add_parser("run", help="run one job")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            job_subparsers.add_parser(
                name, help=summary, description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", help="folder of Parquet tables, or of stored ones")
    parser.add_argument("--catalog", help="namespace of the session's catalog")
    parser.add_argument(
        "--jdbc", type=_read_json_file, help="JSON file of Spark's JDBC options"
    )
    parser.add_argument("--jdbc-schema", help="database schema that holds the tables")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=input|catalog|jdbc",
        help="where one table is; the others are in the first of these sources that is given",
    )


def _add_sweep_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_sweep)
    _add_source_arguments(parser)
    parser.add_argument(
        "--snapshot", action="store_true", help="read the database at one moment"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the outbox and the send logs"
    )
    _add_clock_argument(parser)
    parser.add_argument(
        "--grace-days", type=int, default=GRACE_DAYS, help="default: %(default)s"
    )
    parser.add_argument(
        "--overdue-only", action="store_true", help="skip windows that still run"
    )
    parser.add_argument("--grain", choices=["feed", "batch"], default="feed")
    parser.add_argument("--queue", default=CONTROL_QUEUE, help="default: %(default)s")
    parser.add_argument("--sqs-url", help="send to this queue instead of OUTPUT/queues")


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each of the job's keyword parameters, typed by its default value."""
    parser.set_defaults(command=_run_job, job=job)
    _add_source_arguments(parser)
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "clock":
            _add_clock_argument(parser)
        elif name == "sender":
            parser.add_argument(
                "--sqs",
                dest=name,
                action="store_const",
                const=_create_sqs_sender(),
                help="send to SQS",
            )
        elif name == "output":
            parser.add_argument(option, help="folder for the tables that the job keeps")
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                option,
                nargs="+",
                type=_infer_argument_type(default[0]),
                default=default,
            )
        else:
            parser.add_argument(
                option, type=_infer_argument_type(default), default=default
            )


def _add_clock_argument(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=now,
        help="ISO time in UTC; default: now",
    )


def _infer_argument_type(default: Any) -> Callable[[str], Any]:
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        dict: _read_json_file,
    }
    return converters.get(type(default), type(default))


def _read_json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _create_sqs_sender() -> RetryingSender:
    return RetryingSender(SqsSender())
