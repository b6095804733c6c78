"""Data quality checks for using barcodes as the product key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.barcodes import barcode_status, is_digits, strip_leading_zeros
from larder.operators.joins import LookupTable
from larder.operators.summaries import value_counts
from larder.reporting import JobResult, finish, preview_top
from larder.schema import ROW_ID
from larder.sources import tables


def validate_barcodes(raw_df: DataFrame) -> JobResult:
    """Return the barcode ``status`` of each row and report the row count per status."""
    validated_df = raw_df.select(ROW_ID, "code", barcode_status("code").alias("status"))
    status_counts = preview_top(value_counts(validated_df, ["status"]), "count")
    return finish("validate_barcodes", validated_df, statuses=status_counts)


def find_zero_padding_collisions(raw_df: DataFrame) -> DataFrame:
    """Find groups of numeric barcodes that differ only in their leading zeros."""
    # Codes with the same ``bare_code`` are uniquely identified by their length.
    codes_df = raw_df.filter(is_digits("code")).select(
        strip_leading_zeros("code").alias("bare_code"),
        F.length("code").alias("length"),
        "product_name",
    )
    collisions_df = (
        codes_df.groupBy("bare_code")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("length") < F.max("length")).alias("collides"),
        )
        .filter("collides")
    )
    lengths = F.sort_array(F.collect_set("length"))
    padded_codes = F.transform(lengths, lambda length: F.lpad("bare_code", length, "0"))
    return (
        LookupTable(collisions_df, ["bare_code"], "n_rows")
        .join_to(codes_df, "semi")
        .groupBy("bare_code")
        .agg(
            F.array_join(padded_codes, ",").alias("codes"),
            F.count("*").alias("n_rows"),
            F.count_distinct("product_name").alias("n_names"),
        )
    )


def barcode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check digit of each row's barcode."""
    return validate_barcodes(tables.product_dump(spark, data_dir)).rows


def leading_zero_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that would collide if the column were cast to a numeric type."""
    return find_zero_padding_collisions(tables.product_dump(spark, data_dir))
