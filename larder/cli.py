"""Run a job or a query from the command line: ``python -m larder --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.operators.rows import take_lowest_ids
from larder.plans.analysis.reports import analyse_store, clean_and_analyse
from larder.plans.changes.catalog import update_catalog
from larder.plans.changes.history import write_history
from larder.plans.changes.refresh import refresh_folders
from larder.plans.cleaning.export import clean_and_export
from larder.plans.cleaning.extracts import export_raw, extract_head
from larder.plans.cleaning.parquet import (
    convert_to_typed,
    remove_outliers,
    store_in_folders,
)
from larder.plans.cleaning.store import clean_and_store, normalize_nutrients
from larder.plans.intake.consolidation import consolidate
from larder.plans.intake.hand_typed import load_hand_typed
from larder.plans.intake.imports import import_dump, import_files
from larder.plans.intake.lines import clean_files, load_files, quarantine_ragged
from larder.plans.quality.losses import quarantine_rejected
from larder.plans.repair.combined import repair_catalog
from larder.queries import all_queries
from larder.reporting import PREVIEW_ROWS, JobResult, log
from larder.schema import EDIT_SCHEMA, LINE_SCHEMA, ROW_ID
from larder.session import open_session
from larder.sources.delimited import Quoting
from larder.sources.dump import is_text_dump, quarantine_ragged_records, read_dump
from larder.sources.folders import require_path
from larder.sources.streams import read_stream
from larder.sources.tables import store_table
from larder.streaming.catalog import StreamingCatalog
from larder.streaming.cleaning import CleanExport, NewProducts
from larder.streaming.ingest import LineIngest
from larder.streaming.job import StreamJob
from larder.streaming.screening import EditOutlierDetector
from larder.streaming.statistics import BrandDailyCounts, CategoryStats, TopCalories
from larder.workspace import temporary_folder

_ARGUMENTS = {
    "dump": {
        "help": "tab-separated file or folder with a header, or a path ending in .parquet"
    },
    "edits": {"help": "Parquet table of the change feed"},
    "files": {"help": "Parquet table of raw files and their header lines"},
    "lines": {"help": "Parquet table of raw lines"},
    "source": {"help": "file or folder to read"},
    "data_dir": {"help": "folder that holds product_dump.parquet and the other tables"},
    "output": {"help": "folder to write to"},
    "--output": {"help": "write the whole result to this folder as Parquet"},
    "--quoting": {
        "type": Quoting,
        "default": Quoting.LINE,
        "metavar": "{none,line,multiline,paired}",
        "help": "quoted cells do not occur, stay within a line (the default), or may span lines",
    },
    "--ragged": {
        "metavar": "FOLDER",
        "help": "keep the records that do not fit the header here",
    },
    "--head": {
        "type": int,
        "metavar": "N",
        "help": "trial run on the dump's first N rows",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute'",
    },
    "--show": {
        "type": int,
        "metavar": "N",
        "default": PREVIEW_ROWS,
        "help": "rows to print",
    },
}

_DUMP_OPTIONS = ("--quoting", "--ragged")

# Job parameters with these names are exposed as CLI options, using the job's default values.
_JOB_OPTIONS = {
    "sample_size": {"type": int, "metavar": "N", "help": "products in the side sample"},
    "n_rows": {"type": int, "metavar": "N", "help": "rows in the extract"},
    "min_products": {
        "type": int,
        "metavar": "N",
        "help": "smallest category to average over",
    },
    "batch_days": {
        "type": int,
        "metavar": "N",
        "help": "days of edits to merge as one batch",
    },
    "single_file": {
        "action": "store_true",
        "help": "write one CSV file instead of part files",
    },
    "sodium_range": {
        "type": float,
        "nargs": 2,
        "metavar": ("LOW", "HIGH"),
        "help": "sodium amounts to accept, ends included",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, show its first rows and print its report as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    args.job = partial(args.job, **options)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = open_session(f"larder {args.command}")
        validation_report = _validate_dump(spark, args)
        result = args.run(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"larder {args.command}: {error}\n")
    if args.show:
        result.rows.show(args.show, truncate=60)
    if report := validation_report | result.report:
        print(json.dumps(report, ensure_ascii=False, default=str))


def _validate_dump(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """Quarantine and count ragged records if the command reads a text dump."""
    if "dump" not in args or not is_text_dump(args.dump):
        return {}
    with temporary_folder(spark, "ragged") as folder:
        ragged_df = quarantine_ragged_records(
            spark, args.dump, args.ragged or folder, args.quoting
        )
        n_ragged = ragged_df.count()
    if n_ragged:
        log.warning(
            "%d records of %s do not fit its header; see --ragged", n_ragged, args.dump
        )
    return {"n_ragged_records": n_ragged}


def _run_with_dump(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    df = read_dump(spark, args.dump, args.quoting)
    return args.job(
        df if args.head is None else take_lowest_ids(df, ROW_ID, args.head), args.output
    )


def _run_with_dump_path(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return args.job(spark, args.dump, args.output, args.quoting)


def _run_with_source(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return args.job(spark, args.source, args.output)


def _run_with_changes(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    dump_df = read_dump(spark, args.dump, args.quoting)
    return args.job(dump_df, _read_parquet(spark, args.edits), args.output)


def _run_with_raw_files(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return args.job(
        _read_parquet(spark, args.files), _read_parquet(spark, args.lines), args.output
    )


def _run_with_all_sources(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    source_dfs = (
        _read_parquet(spark, path) for path in (args.files, args.lines, args.edits)
    )
    return args.job(read_dump(spark, args.dump, args.quoting), *source_dfs, args.output)


def _run_with_edit_stream(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    job = args.job(spark, args.output)
    return _run_stream(job, read_stream(spark, args.edits, EDIT_SCHEMA), args.every)


def _run_with_edit_stream_and_dump(
    spark: SparkSession, args: argparse.Namespace
) -> JobResult:
    job = args.job(spark, args.output, read_dump(spark, args.dump, args.quoting))
    return _run_stream(job, read_stream(spark, args.edits, EDIT_SCHEMA), args.every)


def _run_with_line_stream(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    job = args.job(spark, args.output, _read_parquet(spark, args.files))
    return _run_stream(job, read_stream(spark, args.lines, LINE_SCHEMA), args.every)


def _on_tables(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    result_df = args.job(spark, require_path(spark, args.data_dir))
    return JobResult(
        store_table(result_df, args.output) if args.output else result_df, {}
    )


def _run_stream(job: StreamJob, stream_df: DataFrame, every: str | None) -> JobResult:
    job.start(stream_df, every).awaitTermination()
    return JobResult(job.result(), {})


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(require_path(spark, path))


@dataclass(frozen=True)
class _CommandGroup:
    """A group of ``jobs`` that share CLI ``arguments``, which ``run`` converts to job inputs."""

    run: Callable[[SparkSession, argparse.Namespace], JobResult]
    arguments: Sequence[str]
    jobs: Mapping[str, Callable]

    def add_to(self, add_parser: Callable[..., argparse.ArgumentParser]) -> None:
        for name, job in self.jobs.items():
            description = inspect.getdoc(job).replace("``", "")
            subparser = add_parser(
                name,
                help=description.splitlines()[0],
                description=description,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            subparser.set_defaults(run=self.run, job=job)
            for argument in (*self.arguments, "--show"):
                subparser.add_argument(argument, **_ARGUMENTS[argument])
            _add_job_options(subparser, job)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _JOB_OPTIONS:
            flag = "--" + name.replace("_", "-")
            option = subparser.add_argument(
                flag, default=parameter.default, **_JOB_OPTIONS[name]
            )
            option.help += " (default: %(default)s)"


_COMMAND_GROUPS = (
    _CommandGroup(
        _run_with_dump,
        ["dump", "output", *_DUMP_OPTIONS, "--head"],
        {
            "import-dump": import_dump,
            "clean-export": clean_and_export,
            "clean-store": clean_and_store,
            "normalize-nutrients": normalize_nutrients,
            "store-in-folders": store_in_folders,
            "remove-outliers": remove_outliers,
            "convert-to-typed": convert_to_typed,
            "export-raw": export_raw,
            "extract-head": extract_head,
            "quarantine-rejected": quarantine_rejected,
            "repair-catalog": repair_catalog,
        },
    ),
    _CommandGroup(
        _run_with_dump_path,
        ["dump", "output", *_DUMP_OPTIONS],
        {"clean-and-analyse": clean_and_analyse},
    ),
    _CommandGroup(
        _run_with_source,
        ["source", "output"],
        {
            "analyse": analyse_store,
            "import-files": import_files,
            "load-hand-typed": load_hand_typed,
        },
    ),
    _CommandGroup(
        _run_with_all_sources,
        ["dump", "files", "lines", "edits", "output", *_DUMP_OPTIONS],
        {"consolidate": consolidate},
    ),
    _CommandGroup(
        _run_with_raw_files,
        ["files", "lines", "output"],
        {
            "load-files": load_files,
            "clean-files": clean_files,
            "quarantine-ragged": quarantine_ragged,
        },
    ),
    _CommandGroup(
        _run_with_changes,
        ["dump", "edits", "output", *_DUMP_OPTIONS],
        {
            "update-catalog": update_catalog,
            "refresh-folders": refresh_folders,
            "write-history": write_history,
        },
    ),
    _CommandGroup(
        _run_with_edit_stream,
        ["edits", "output", "--every"],
        {
            "stream-clean-export": CleanExport,
            "stream-new-products": NewProducts,
            "stream-top-calories": TopCalories,
            "stream-brand-days": BrandDailyCounts,
            "stream-category-stats": CategoryStats,
        },
    ),
    _CommandGroup(
        _run_with_edit_stream_and_dump,
        ["dump", "edits", "output", *_DUMP_OPTIONS, "--every"],
        {
            "stream-catalog": StreamingCatalog,
            "stream-suspect-edits": EditOutlierDetector,
        },
    ),
    _CommandGroup(
        _run_with_line_stream,
        ["files", "lines", "output", "--every"],
        {"stream-lines": LineIngest},
    ),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Food catalog jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in _COMMAND_GROUPS:
        group.add_to(commands.add_parser)
    query = commands.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    queries = query.add_subparsers(required=True, metavar="NAME")
    _CommandGroup(_on_tables, ["data_dir", "--output"], all_queries()).add_to(
        queries.add_parser
    )
    return parser
