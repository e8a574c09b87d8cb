"""Command-line interface for running loads, streaming jobs and reports."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashmart import catalog
from crashmart.operators.profile import count_rows
from crashmart.plans import databases, ingest
from crashmart.plans.full_load import LayerPaths, full_load
from crashmart.plans.layer_reports import publish_layer_reports
from crashmart.plans.profiling import publish_profile
from crashmart.plans.star import Star
from crashmart.plans.star_loads import cleaned_batches
from crashmart.session import build_session
from crashmart.sources import csv_files
from crashmart.sources.database import Database
from crashmart.sources.tables import store
from crashmart.sources.workspace import scratch_folder
from crashmart.streaming.arrivals import FileStreamSource
from crashmart.streaming.loads import CleanIngest, CsvIngest, StarIngest
from crashmart.streaming.monitors import HourlyCounts, NewLabelMonitor, RunningProfile

type Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Read credentials from the environment to keep them out of process listings and the Spark config.
_CREDENTIAL_ENV_VARS = {
    "user": "CRASHMART_DB_USER",
    "password": "CRASHMART_DB_PASSWORD",
}

_STREAMS = {"csv": CsvIngest, "hourly": HourlyCounts, "profile": RunningProfile}
_STREAMS_WITH_HISTORY = {
    "clean": CleanIngest,
    "star": StarIngest,
    "labels": NewLabelMonitor,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result, creating a Spark session if none is provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in catalog.discover_jobs().items():
            print(name, *(f"[{option}=]" for option in catalog.get_option_parsers(job)))
            print(f"    {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crashmart").setLevel(logging.INFO)
    result = arguments.command(
        spark or build_session(arguments.master, dict(arguments.conf)), arguments
    )
    if result is not None:
        result.show(arguments.show, truncate=40)


def _run_job(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a job on a data folder."""
    job = catalog.discover_jobs()[arguments.job]
    parsers = catalog.get_option_parsers(job)
    try:
        options = {name: parsers[name](text) for name, text in arguments.options}
    except (KeyError, ValueError) as error:
        raise SystemExit(
            f"Bad option ({error}); {arguments.job} takes: {', '.join(parsers) or 'none'}"
        ) from error
    result = job(spark, arguments.data_dir, **options)
    return store(result, arguments.result) if arguments.result else result


def _load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Update the raw table, clean table and star schema from CSV files."""
    return full_load(
        spark,
        arguments.source,
        LayerPaths(arguments.raw, arguments.clean, arguments.model),
    )


def _load_typed(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load valid CSV files into the typed table and list the rejected files."""
    return ingest.load_typed(spark, arguments.source, arguments.folder)


def _load_by_header(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Overwrite the raw and clean tables from CSV files, matching columns by header."""
    return ingest.load_by_header(
        spark, arguments.source, arguments.raw, arguments.clean
    )


def _publish_reports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish the data profile and star schema reports for previously loaded layers."""
    return publish_layer_reports(
        spark,
        LayerPaths(arguments.raw, arguments.clean, arguments.model),
        arguments.folder,
    )


def _load_database(spark: SparkSession, arguments: Namespace) -> None:
    """Load a Parquet table of reports as one batch into a database's raw table, clean table and star schema."""
    databases.load_batch(
        _get_database(spark, arguments.url),
        arguments.batch_id,
        spark.read.parquet(arguments.reports),
    )


def _load_batches(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Clean a Parquet table of incoming batches and load them into a star schema."""
    star = Star(spark, arguments.model)
    with cleaned_batches(spark.read.parquet(arguments.deliveries)) as batches:
        star.load(batches)
    return count_rows({name: table.read() for name, table in star.tables.items()})


def _infer_types(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Infer and save the column types of each CSV file."""
    return ingest.infer_column_types(spark, arguments.source, arguments.folder)


def _publish_profile(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish the data profile of a flat Parquet table or a folder of CSV files."""
    path = arguments.table
    output_dir = arguments.folder
    if not arguments.csv:
        return publish_profile(spark.read.parquet(path), path, output_dir)
    with scratch_folder(spark) as staging_dir:
        return publish_profile(
            csv_files.read_inferred(
                spark, path, staging_dir, f"{output_dir}/quarantine"
            ),
            path,
            output_dir,
        )


def _extract_table(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Extract a layer's table from a database."""
    return databases.extract_layer(
        _get_database(spark, arguments.url), arguments.layer, arguments.folder
    )


def _upload_table(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite a layer's database table with a Parquet table."""
    table = databases.layer_table(arguments.layer)
    _get_database(spark, arguments.url).replace(
        table, spark.read.parquet(arguments.table)
    )


def _publish_star(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish a star schema to a database that enforces its key constraints."""
    star = Star(spark, arguments.model)
    database = _get_database(spark, arguments.url)
    return databases.publish_star(
        database, star.facts(), star.dimensions(), arguments.quarantine
    )


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Process all available files, and keep polling for new ones if an interval is set."""
    source = FileStreamSource(
        spark, arguments.source, arguments.folder, arguments.interval
    )
    if arguments.kind in _STREAMS:
        job = _STREAMS[arguments.kind](source)
    elif arguments.history:
        job = _STREAMS_WITH_HISTORY[arguments.kind](
            source, spark.read.parquet(arguments.history)
        )
    else:
        raise SystemExit(f"The {arguments.kind} stream needs --history")
    job.start().awaitTermination()


def _get_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, url, credentials)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crashmart", description="Load and analyse road-crash reports."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the jobs that can be run on a data folder."
    ).set_defaults(command=None)

    def add_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "options",
        type=_parse_setting,
        nargs="*",
        metavar="NAME=VALUE",
        help="such as output=FOLDER",
    )
    run_parser.add_argument(
        "--result", help="a Parquet table to replace with the returned rows"
    )

    add_command("load", _load, "source", "raw", "clean", "model")
    add_command("load-typed", _load_typed, "source", "folder")
    add_command("load-by-header", _load_by_header, "source", "raw", "clean")
    add_command("load-database", _load_database, "reports", "batch_id", "url")
    add_command("report", _publish_reports, "raw", "clean", "model", "folder")
    add_command("load-batches", _load_batches, "deliveries", "model")
    add_command("infer-types", _infer_types, "source", "folder")
    add_command("profile", _publish_profile, "table", "folder").add_argument(
        "--csv", action="store_true"
    )
    add_command("extract", _extract_table, "url", "folder").add_argument(
        "--layer", choices=databases.LAYERS, required=True
    )
    add_command("upload", _upload_table, "table", "url").add_argument(
        "--layer", choices=databases.LAYERS, required=True
    )
    add_command("publish", _publish_star, "model", "url", "quarantine")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("kind", choices=[*_STREAMS, *_STREAMS_WITH_HISTORY])
    stream_parser.add_argument("source")
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--history", help="the raw table that gives fill values and known labels"
    )
    stream_parser.add_argument(
        "--interval", help='the time between micro-batches, such as "1 minute"'
    )
    return parser
