"""JSON exports of the raw dump, with no cleaning applied."""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.json_text import row_to_json
from larder.operators.rows import take_lowest_ids
from larder.reporting import JobResult, finish, preview
from larder.schema import PRODUCT_COLUMNS, ROW_ID
from larder.sources import tables
from larder.sources.folders import require_replaceable
from larder.sources.json_lines import store_json_lines
from larder.workspace import scratch_folder

# Default number of rows to extract for trial runs.
HEAD_ROWS = 10_000


def export_raw(dump: DataFrame, output: str) -> JobResult:
    """Write each row's product columns as one JSON object per line."""
    require_replaceable(dump.sparkSession, output)
    columns = [name for name in PRODUCT_COLUMNS if name in dump.columns]
    json_rows = dump.select(ROW_ID, row_to_json(columns).alias("json_text"))
    json_rows.select("json_text").write.mode("overwrite").text(output)
    return finish("export_raw", json_rows)


def extract_head(dump: DataFrame, output: str, n_rows: int = HEAD_ROWS) -> JobResult:
    """Write the first ``n_rows`` rows by row ID as JSON Lines, regardless of storage layout."""
    extract = store_json_lines(take_lowest_ids(dump, ROW_ID, n_rows), output)
    return finish("extract_head", extract, first_rows=preview(extract.orderBy(ROW_ID)))


def raw_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every raw row as a JSON object."""
    dump = tables.product_dump(spark, data_dir)
    return export_raw(dump, scratch_folder(spark, "raw-json")).rows


def dump_head_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first 10,000 rows of the dump for previews and trial runs."""
    dump = tables.product_dump(spark, data_dir)
    extract = extract_head(dump, scratch_folder(spark, "head")).rows
    return extract.select(ROW_ID, "code", "product_name", "categories", "brands")
