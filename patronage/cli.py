"""Command-line interface to list and run jobs, load extracts, process stream backlogs and inspect published outputs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from patronage import settings
from patronage.plans.catalog import SUBJECTS, discover_batch_jobs
from patronage.plans.reporting import render_validation_report
from patronage.retail.extracts import load_extracts
from patronage.session import build_session
from patronage.sources.tables import read_stream
from patronage.sources.versions import VersionStore, find_published_stores
from patronage.streaming.jobs import STREAMS


def _create_session(options: argparse.Namespace) -> SparkSession:
    """Create an isolated session so that one command's settings never leak into another."""
    spark = build_session(options.master).newSession()
    for name, value in options.settings:
        spark.conf.set(settings.CONF_PREFIX + name, value)
    return spark


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_batch_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    jobs = discover_batch_jobs()
    for name in options.jobs:
        accepts_output_dir = "output_dir" in inspect.signature(jobs[name]).parameters
        result = jobs[name](
            spark,
            options.data,
            **({"output_dir": options.output} if accepts_output_dir else {}),
        )
        if options.output:
            store = VersionStore(spark, f"{options.output}/results/{name}")
            version = store.reserve()
            result.write.parquet(store.folder(version))
            store.publish(version)
            print(f"{name}: {store.current}")
        else:
            result.show()


def _load_table(options: argparse.Namespace) -> None:
    invoice_lines = load_extracts(
        _create_session(options), dict(options.extracts), options.table
    )
    print(f"{options.table} holds {invoice_lines.count()} lines")


def _run_stream(options: argparse.Namespace) -> None:
    table, update = STREAMS[options.stream]
    stream_df = read_stream(
        _create_session(options), options.inbox, table, options.files_per_batch
    )
    print(f"{options.stream} holds {update(stream_df, options.output).count()} rows")


def _print_status(options: argparse.Namespace) -> None:
    for store in find_published_stores(_create_session(options), options.output):
        name = store.path.removeprefix(options.output).strip("/")
        metadata = store.receipt
        size = f"{metadata['rows']} rows" if "rows" in metadata else ""
        print(
            f"{name:45} v{metadata['version']:<4} {metadata.get('published', '')} {size}".rstrip()
        )


def _print_report(options: argparse.Namespace) -> None:
    print(
        render_validation_report(
            _create_session(options), options.output, options.subject
        )
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = _parse_assignment(text)
    try:
        settings.parse_setting(name, value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer and media analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    spark_parser.set_defaults(settings=[])

    subparsers.add_parser(
        "list", help="name the jobs and say what they are for"
    ).set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run jobs one after the other"
    )
    run_parser.add_argument(
        "jobs", nargs="+", choices=list(discover_batch_jobs()), metavar="JOB"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="the folder for stages and results; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a setting",
    )
    run_parser.set_defaults(command=_run)

    load_parser = subparsers.add_parser(
        "load",
        parents=[spark_parser],
        help="load CSV extracts of invoice lines into one table",
    )
    load_parser.add_argument(
        "extracts", nargs="+", type=_parse_assignment, metavar="NAME=PATH"
    )
    load_parser.add_argument(
        "--table",
        required=True,
        help="where the table is kept, such as <data>/retail_lines",
    )
    load_parser.set_defaults(command=_load_table)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[spark_parser],
        help="work off the files that have newly arrived",
    )
    stream_parser.add_argument("stream", choices=list(STREAMS))
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the table and the stream's state",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.set_defaults(command=_run_stream)

    status_parser = subparsers.add_parser(
        "status", parents=[spark_parser], help="list what an output folder holds"
    )
    status_parser.add_argument("--output", required=True)
    status_parser.set_defaults(command=_print_status)

    report_parser = subparsers.add_parser(
        "report", parents=[spark_parser], help="print a subject's reports as Markdown"
    )
    report_parser.add_argument("subject", choices=SUBJECTS)
    report_parser.add_argument(
        "--output",
        required=True,
        help="the folder in which the subject's jobs have published",
    )
    report_parser.set_defaults(command=_print_report)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    options.command(options)
