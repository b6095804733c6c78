"""Measure the overlap between other senders' files and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.barcodes import is_identifying_code
from larder.functions.text import fingerprint
from larder.operators.rows import all_of
from larder.operators.summaries import total, value_counts
from larder.plans.changes.catalog import build_initial_catalog
from larder.plans.intake.lines import parse_lines
from larder.schema import LISTING_COLUMNS
from larder.sources import tables

_MATCH_STATUSES = ("uncoded", "new", "agreeing", "conflicting")


def compare_with_catalog(
    files: DataFrame, lines: DataFrame, dump: DataFrame
) -> DataFrame:
    """Count each valid file's lines by match status against the first dump row per barcode.

    A line is *uncoded* if it has no identifying barcode and *new* if its barcode is not in the
    dump. It is *conflicting* if a name, category or brand is present on both sides and differs,
    and *agreeing* otherwise.
    """
    columns = ["code", *LISTING_COLUMNS]
    incoming = value_counts(
        parse_lines(files, lines, columns), ["file_id", *columns], "n_lines"
    )
    # A derived join key forces both sides to reshuffle, so Spark can split skewed partitions.
    join_key = fingerprint("code").alias("key")
    catalog = build_initial_catalog(dump.filter(is_identifying_code("code")))
    listings = catalog.select(join_key, F.struct(*LISTING_COLUMNS).alias("listed"))
    is_equal = all_of(F.col(name) == F.col("listed")[name] for name in LISTING_COLUMNS)
    match_status = (
        F.when(~is_identifying_code("code"), "uncoded")
        .when(F.isnull("listed"), "new")
        .when(~is_equal, "conflicting")
        .otherwise("agreeing")
    )
    counts = [
        total("n_lines", F.col("verdict") == name).alias(f"n_{name}")
        for name in _MATCH_STATUSES
    ]
    return (
        incoming.select("*", join_key)
        .join(listings, "key", "left")
        .withColumn("verdict", match_status)
        .groupBy("file_id")
        .agg(total("n_lines").alias("n_lines"), *counts)
    )


def sender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each raw file that are new to, match or conflict with the catalog."""
    files, lines = tables.read_files_and_lines(spark, data_dir)
    return compare_with_catalog(files, lines, tables.product_dump(spark, data_dir))
