"""Load a manually entered dump without silently dropping any lines.

Each line is one record. A field that starts with a quote extends to the next unescaped quote and
may contain tabs. Inside a quoted field, a backslash escapes a quote or a backslash. In unquoted
fields, both characters are literal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cells import to_integer
from larder.operators.columns import normalize_names, with_columns_computed_once
from larder.reporting import JobResult, finish
from larder.schema import ROW_ID
from larder.sources.folders import require_path
from larder.sources.tables import store_table
from larder.workspace import observe_metrics

STATUSES = ("ok", "bad_quote", "ragged", "header")

# Matches one field and its trailing tab, anchored to the end of the previous match.
_CELL_PATTERN = r'(?s)\G("(?:[^"\\]++|\\.)*+"|(?!")[^\t]*+)\t'


def load_hand_typed(spark: SparkSession, source: str, output: str) -> JobResult:
    """Load tab-separated files line by line and quarantine malformed lines.

    A line's ``status`` is ``bad_quote`` if a quoted field does not close immediately before a tab
    or the end of the line, ``ragged`` if its field count differs from the header's, and ``ok``
    otherwise. Valid records are written to ``outcome=loaded``. Malformed lines are written
    unchanged to ``outcome=quarantined`` and keep only their ``row_id`` in the result. Empty fields
    become null.

    All files must have the same header. Any line identical to it is counted as a header.
    """
    lines = spark.read.text(require_path(spark, source))
    header = _with_cells(lines.filter(F.col("_metadata.file_block_start") == 0)).first()
    if header is None:
        raise ValueError(f"The input has no header line: {source}")
    names = normalize_names(
        cell or f"_c{index}" for index, cell in enumerate(header.cells)
    )

    status = (
        F.when(F.col("value") == header.value, "header")
        .when(~F.col("is_split"), "bad_quote")
        .when(F.size("cells") != len(names), "ragged")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    is_header = F.col("status") == "header"
    cells = {
        name: F.when(is_ok, F.get("cells", index)) for index, name in enumerate(names)
    }
    if ROW_ID in names:
        cells[ROW_ID] = to_integer(F.get("cells", names.index(ROW_ID)), "bigint")
    parsed = _with_cells(lines.withColumn("file", F.col("_metadata.file_path")))
    parsed = parsed.withColumn("status", status).select(
        "file",
        "status",
        F.struct(*(cell.alias(name) for name, cell in cells.items())).alias("record"),
        F.when(~is_ok, F.col("value")).alias("line_text"),
        F.when(is_ok, "loaded")
        .when(is_header, "header")
        .otherwise("quarantined")
        .alias("outcome"),
    )
    metrics = {f"n_{name}": F.count_if(F.col("status") == name) for name in STATUSES}
    parsed, observation = observe_metrics(parsed, **metrics)
    stored = store_table(parsed, output, partition_by=["outcome"])
    _require_headers(stored)
    records = stored.filter(F.col("outcome") != "header").select("status", "record.*")
    return finish("load_hand_typed", records, **observation.get)


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells``, parsed up to the first malformed quote, and ``is_split`` (fully parsed)."""
    matches = F.regexp_extract_all(
        F.concat("value", F.lit("\t")), F.lit(_CELL_PATTERN), 1
    )
    is_fully_parsed = (F.size("found") > 0) & (
        F.array_join("found", "\t") == F.col("value")
    )
    return with_columns_computed_once(lines, {"found": matches}).withColumns(
        {"cells": F.transform("found", _unquote), "is_split": is_fully_parsed}
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.regexp_replace(
        cell.substr(F.lit(2), F.length(cell) - 2), r'\\(["\\])', "$1"
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )


def _require_headers(df: DataFrame) -> None:
    files = df.groupBy("file").agg(
        F.bool_or(F.col("status") == "header").alias("has_header")
    )
    if invalid := files.filter(~F.col("has_header")).first():
        raise ValueError(
            f"The header does not conform to that of the other files: {invalid.file}"
        )
