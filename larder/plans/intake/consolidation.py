"""Consolidate the dump, the senders' files and the change feed into one catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.barcodes import is_identifying_code
from larder.functions.text import is_filled
from larder.plans.changes.catalog import get_latest_edits
from larder.plans.intake.lines import parse_lines
from larder.reporting import JobResult, finish
from larder.schema import DETAIL_COLUMNS, PRODUCT_COLUMNS, ROW_ID
from larder.sources import tables
from larder.workspace import observe_metrics, scratch_folder

ORIGINS = ("dump", "file", "edit")


def consolidate(
    dump: DataFrame, files: DataFrame, lines: DataFrame, edits: DataFrame, output: str
) -> JobResult:
    """Merge the dump, sender files and edits, and write one record per identifying barcode.

    Each column takes the first non-blank value, with dump rows taking precedence over file lines.
    Only lines with the same field count as their header are used. The latest edit for a barcode
    then replaces or deletes the whole record. ``origin`` holds the record's source, and
    ``n_file_cells`` counts the values taken from the files.
    """
    accepted = parse_lines(files, lines, only_fitting=True)
    listings = _with_origin(dump, ROW_ID, False).union(
        _with_origin(accepted, "line_id", True)
    )
    has_barcode = is_identifying_code("code")
    first_non_blank = [
        F.min(F.when(is_filled(name), F.struct("is_line", "place", name))).alias(name)
        for name in DETAIL_COLUMNS
    ]
    merged = listings.filter(has_barcode).groupBy("code")
    merged = merged.agg(F.bool_and("is_line").alias("only_in_files"), *first_non_blank)
    latest_edits = get_latest_edits(edits.filter(has_barcode)).select(
        "code", "is_delete", F.struct(*DETAIL_COLUMNS).alias("edit")
    )
    # Both sides are already partitioned by barcode, one row per key, so the join adds no shuffle.
    active = merged.join(latest_edits, "code", "full").filter(
        ~F.col("is_delete").eqNullSafe(True)
    )

    metrics = {
        f"n_from_{name}": F.count_if(F.col("origin") == name) for name in ORIGINS
    }
    catalog, observation = observe_metrics(
        active.select("code", *_merged_record_columns()), **metrics
    )
    stored = tables.store_table(catalog, output)
    n_accepted, n_uncoded = listings.agg(
        F.count_if("is_line"), F.count_if(~has_barcode)
    ).first()
    return finish(
        "consolidate",
        stored,
        n_rejected_lines=lines.count() - n_accepted,
        n_uncoded_listings=n_uncoded,
        n_uncoded_edits=edits.filter(~has_barcode).select("edit_id").distinct().count(),
        **observation.get,
    )


def _with_origin(df: DataFrame, order_col: str, is_line: bool) -> DataFrame:
    origin_columns = [F.lit(is_line).alias("is_line"), F.col(order_col).alias("place")]
    return df.select(*origin_columns, *PRODUCT_COLUMNS)


def _merged_record_columns() -> list[Column]:
    is_edited = F.isnotnull("edit")
    detail_columns = [
        F.when(is_edited, F.col("edit")[name]).otherwise(F.col(name)[name]).alias(name)
        for name in DETAIL_COLUMNS
    ]
    origin = (
        F.when(is_edited, "edit").when(F.col("only_in_files"), "file").otherwise("dump")
    )
    n_from_lines = sum(
        F.col(name)["is_line"].eqNullSafe(True).cast("int") for name in DETAIL_COLUMNS
    )
    n_file_cells = F.when(is_edited, 0).otherwise(n_from_lines)
    return [*detail_columns, origin.alias("origin"), n_file_cells.alias("n_file_cells")]


def consolidate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog built from the dump, the raw files and the change feed."""
    dump, edits = tables.read_dump_and_edits(spark, data_dir)
    files, lines = tables.read_files_and_lines(spark, data_dir)
    return consolidate(
        dump, files, lines, edits, scratch_folder(spark, "consolidated")
    ).rows
