"""Command-line interface: `python -m clausemill COMMAND ...` or `spark-submit clausemill/__main__.py COMMAND ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from itertools import chain
from typing import Any

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from clausemill import streaming
from clausemill.functions.patterns import matches
from clausemill.ingest import ingest
from clausemill.operators.submissions import ALL_8K_FILINGS, FilingSelection
from clausemill.plans import JOBS
from clausemill.rules import Rules
from clausemill.runner import OUTPUT_FORMATS, BuildConfig, build, read_envelopes
from clausemill.session import get_session
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.name_file import NAME_COLUMN, read_name_file
from clausemill.sources.tables import (
    check_no_path_overlap,
    check_replaceable,
    write_table,
)
from clausemill.unpack import unpack

STREAMS = {
    "records": streaming.RecordStream,
    "dataset": streaming.DatasetStream,
    "submissions": streaming.SubmissionStream,
    "progress": streaming.DownloadProgress,
    "completeness": streaming.FilingCompleteness,
    "redownloads": streaming.RefetchedFiles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a one-line message on path or configuration errors."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clausemill").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clausemill",
        description="Mine supply-chain language from filed contracts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--rules", help="TOML file that changes the built-in rules"
    )
    names_parser = argparse.ArgumentParser(add_help=False)
    names_parser.add_argument(
        "--names",
        help="CSV or Parquet file with the column CIK and a column of company names",
    )
    names_parser.add_argument(
        "--name-column",
        default=NAME_COLUMN,
        help="the column of names (default: %(default)s)",
    )
    errors_parser = argparse.ArgumentParser(add_help=False)
    errors_parser.add_argument(
        "--require-names",
        action="store_true",
        help="stop if the name file is missing or unusable",
    )
    errors_parser.add_argument(
        "--unreadable",
        help="table to write with every file that could not be read, and the cause",
    )
    filings_parser = argparse.ArgumentParser(add_help=False)
    filings_parser.add_argument(
        "--quarter",
        type=_parse_quarter,
        help="only the filings of one quarter, such as 2004Q1",
    )
    filings_parser.add_argument(
        "--forms", nargs="+", help="form types to take in place of 8-K"
    )

    command = subparsers.add_parser(
        "build",
        parents=[rules_parser, names_parser, errors_parser],
        help="build the dataset from an archive",
    )
    command.add_argument(
        "archive",
        help="root of the folder tree, or an attachments table ending in .parquet",
    )
    command.add_argument(
        "output", help="folder to write; with --format single-csv, the file"
    )
    command.add_argument("--format", choices=OUTPUT_FORMATS, default="csv")
    command.add_argument(
        "--envelopes",
        help="tree or table of submissions whose headers identify the firms",
    )
    command.set_defaults(command=_run_build)

    command = subparsers.add_parser(
        "unpack",
        parents=[filings_parser],
        help="unpack full submissions into a folder tree",
    )
    command.add_argument(
        "envelopes",
        help="tree that holds the submissions, or a table ending in .parquet",
    )
    command.add_argument("root", help="root of the tree to write to")
    command.add_argument(
        "rejects", help="table to write with what could not be unpacked"
    )
    command.set_defaults(command=_unpack)

    command = subparsers.add_parser(
        "ingest",
        parents=[names_parser, errors_parser],
        help="land a folder tree as input tables",
    )
    command.add_argument("root", help="root of the folder tree")
    command.add_argument("data_dir", help="folder to write the tables to")
    command.add_argument(
        "--listed-only",
        action="store_true",
        help="leave out images and all else that is not mined",
    )
    command.set_defaults(command=_run_ingest)

    command = subparsers.add_parser("jobs", help="list the jobs that `run` knows")
    command.set_defaults(command=_list_jobs)

    command = subparsers.add_parser(
        "run",
        parents=[rules_parser, filings_parser],
        help="run a job on the input tables",
    )
    command.add_argument("job", choices=JOBS, metavar="job")
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument(
        "--output", help="where a job that stores tables or models puts them"
    )
    command.add_argument(
        "--save",
        help="table to write the job's result to, instead of showing its first rows",
    )
    command.add_argument(
        "--save-rules",
        help="rules file to write with what learn_abbreviations has learned",
    )
    command.set_defaults(command=_run_job)

    command = subparsers.add_parser(
        "stream",
        parents=[rules_parser, names_parser],
        help="process input tables as they arrive",
    )
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "landing",
        help="folder with one subfolder of arriving Parquet files for each input table",
    )
    command.add_argument("output", help="folder for the results and the checkpoint")
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when caught up",
    )
    command.add_argument(
        "--batch-mb",
        type=int,
        default=16384,
        help="input per table and batch (default: %(default)s)",
    )
    command.set_defaults(command=_run_stream)
    return parser


def _run_build(args: argparse.Namespace) -> None:
    spark = get_session()
    options = _rule_options(spark, args)
    paths = (args.archive, args.output, args.names, args.envelopes)
    if args.unreadable:
        check_no_path_overlap(spark, args.unreadable, *paths)
    options |= {
        "output_format": args.format,
        "name_column": args.name_column,
        "requires_names": args.require_names,
    }
    result = build(spark, BuildConfig(*paths, **options))
    if args.unreadable:
        write_table(result.failure_report(), args.unreadable)


def _unpack(args: argparse.Namespace) -> None:
    unpack(
        read_envelopes(get_session(), args.envelopes),
        args.root,
        args.rejects,
        _build_selection(args, ALL_8K_FILINGS),
    )


def _run_ingest(args: argparse.Namespace) -> None:
    spark = get_session()
    options = {"listed_only": args.listed_only, "requires_names": args.require_names}
    if args.unreadable:
        check_no_path_overlap(spark, args.unreadable, args.root, args.names)
        check_replaceable(spark, args.unreadable)
    result = ingest(
        spark, args.root, args.data_dir, args.names, args.name_column, **options
    )
    if args.unreadable:
        write_table(result.unreadable, args.unreadable)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    spark, job = get_session(), JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = _rule_options(spark, args)
    if args.output:
        options["output"] = args.output
    if args.save_rules:
        options["rules_file"] = args.save_rules
    if args.quarter or args.forms:
        options["selection"] = _build_selection(
            args, getattr(parameters.get("selection"), "default", ALL_8K_FILINGS)
        )
    _check_options(args.job, options, parameters)
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        write_table(result_df, args.save)
    else:
        result_df.show(truncate=80)


def _run_stream(args: argparse.Namespace) -> None:
    spark, job = get_session(), STREAMS[args.job]
    parameters = inspect.signature(job).parameters
    options = _rule_options(spark, args)
    if args.names or "name_lines" in parameters:
        options["name_lines"] = read_name_file(spark, args.names, args.name_column)
    _check_options(args.job, options, parameters)
    max_bytes = args.batch_mb << 20
    streams = (
        streaming.read_arrivals(spark, f"{args.landing}/{table}", table, max_bytes)
        for table in job.inputs
    )
    job(spark, args.output, **options).start(
        *streams, every=args.every
    ).awaitTermination()


def _check_options(
    job_name: str, options: dict[str, Any], parameters: dict[str, Any]
) -> None:
    if unsupported := options.keys() - parameters.keys():
        raise ValueError(
            f"The job {job_name} takes no {' or '.join(sorted(unsupported))}"
        )


def _rule_options(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    if not args.rules:
        return {}
    rules = Rules.from_toml(SparkPath(spark, args.rules).read_text())
    for pattern in chain([rules.date_pattern], rules.core, *rules.noise.values()):
        try:
            spark.range(1).select(matches(lit(""), pattern)).first()
        except PySparkException as error:
            raise ValueError(
                f"Not a valid regular expression: {pattern.regex}"
            ) from error
    return {"rules": rules}


def _build_selection(
    args: argparse.Namespace, default: FilingSelection
) -> FilingSelection:
    selection = args.quarter or default
    return replace(selection, form_types=tuple(args.forms)) if args.forms else selection


def _parse_quarter(text: str) -> FilingSelection:
    if not (match := re.fullmatch(r"(\d{4})Q([1-4])", text)):
        raise argparse.ArgumentTypeError("write the quarter like 2004Q1")
    return FilingSelection.quarter(int(match[1]), int(match[2]))
