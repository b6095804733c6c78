"""Helpers for building test data and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from larder.plans.products import clean_products
from larder.schema import EDIT_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA
from larder.sources import folders
from larder.sql_text import equivalent_sql

SCHEMAS = {
    "product_dump": StructType([StructField("row_id", LongType()), *PRODUCT_SCHEMA]),
    "product_edits": EDIT_SCHEMA,
    "dump_lines": LINE_SCHEMA,
    "dump_files": StructType()
    .add("file_id", "long")
    .add("file_name", "string")
    .add("header_line", "string"),
    "category_tree": StructType().add("tag", "string").add("parent_tag", "string"),
}

FEED_START = datetime(2026, 1, 1)


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def product(**cells):
    """Build a product record from defaults that pass every filter, overridden by ``cells``."""
    defaults = {
        "product_name": "Jam",
        "categories": "Spreads",
        "brands": "Acme",
        "states": "ok",
    }
    return defaults | cells


def make_product_dump(spark, records):
    """Build a product dump DataFrame, defaulting ``row_id`` to each record's 1-based position."""
    records_with_ids = (
        {"row_id": row_id} | record for row_id, record in enumerate(records, 1)
    )
    return make_dataframe(spark, "product_dump", records_with_ids)


def make_cleaned_products(spark, records):
    """Build cleaned products from column overrides, defaulting to a unique name for each."""
    named_records = [
        product(product_name=str(n)) | cells for n, cells in enumerate(records)
    ]
    return clean_products(make_product_dump(spark, named_records))


def edit(edit_id, code, day, *, received=None, is_delete=False, **cells):
    """Build an edit made ``day`` days after ``FEED_START``, received with no delay by default."""
    return ({} if is_delete else product(**cells)) | {
        "edit_id": edit_id,
        "code": code,
        "edited_at": FEED_START + timedelta(days=day),
        "received_at": FEED_START
        + timedelta(days=day if received is None else received),
        "is_delete": is_delete,
    }


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_before_success_marker(folder_prefix):
    """Return a patch that fails a job after it writes a matching folder, before the success marker."""
    original_mark_finished = folders.mark_finished

    def mark_or_fail(spark, folder, stamp=""):
        if Path(folder).name.startswith(folder_prefix):
            raise SimulatedJobFailure
        original_mark_finished(spark, folder, stamp)

    return mock.patch.object(folders, "mark_finished", mark_or_fail)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def evaluate_expression(spark, expression, cells):
    """Evaluate ``expression`` on each string in ``cells`` and return the results in input order."""
    indexed_table = pa.table(
        {"n": range(len(cells)), "cell": pa.array(cells, pa.string())}
    )
    df = spark.createDataFrame(indexed_table)
    return [row[1] for row in df.select("n", expression("cell")).orderBy("n").collect()]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def list_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(newest_first)

    last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    stages = []
    yield stages
    for stage in list_stages():
        if stage.stageId() <= last_stage_id:
            break
        if stage.numCompleteTasks():
            stages.append(stage)


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark, query, data_dir):
    """Assert that the query returns the same columns, types and rows as its equivalent SQL."""
    expected = run_sql(data_dir, equivalent_sql(query))
    actual = query(spark, data_dir).toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _get_column_types(table):
    return [
        (field.name, str(field.type).removesuffix("_view")) for field in table.schema
    ]


def _sort_rows(rows):
    def sort_key(row):
        rounded = (
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
