"""Test that streaming jobs match the single-batch result after a restart and micro-batch replay."""

import random

import pyarrow.parquet as pq
import pytest

from larder.plans.changes.catalog import upsert_catalog
from larder.settings import STREAM_BATCH_BYTES, session_settings
from larder.sources import tables
from larder.sources.streams import read_stream
from larder.sql_text import equivalent_sql
from larder.streaming.catalog import StreamingCatalog
from larder.streaming.cleaning import (
    CleanExport,
    NewProducts,
    stream_clean_export,
    stream_dedupe_products,
)
from larder.streaming.ingest import LineIngest, stream_ingest_lines
from larder.streaming.screening import EditOutlierDetector, stream_suspect_edits
from larder.streaming.statistics import (
    BrandDailyCounts,
    CategoryStats,
    TopCalories,
    stream_brand_daily_counts,
    stream_category_stats,
    stream_top_calories,
)
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    edit,
    make_dataframe,
    run_sql,
    collect_sorted_tuples,
)

NAMED_EDITS_SQL = """
    SELECT product_name, categories, edit_id, code, brands FROM product_edits
    WHERE NOT is_delete AND product_name IS NOT NULL AND categories IS NOT NULL
"""


class FileStreamSource:
    """A Parquet input directory streamed one file per micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()

    def deliver(self, records):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, records), self.folder / file_name)

    def stream(self):
        with session_settings(self.spark, {STREAM_BATCH_BYTES.key: 1}):
            return read_stream(self.spark, str(self.folder), SCHEMAS[self.table])


def run_with_restart(spark, data_dir, table, tmp_path, make_job):
    """Run a job over three input files and return its results before and after a restart.

    The first run processes two files. The restarted job replays the second and processes the third.
    """
    records = pq.read_table(tables.table_path(data_dir, table)).to_pylist()
    random.Random(8).shuffle(records)
    source = FileStreamSource(spark, tmp_path, table)
    output_dir = tmp_path / "job"
    source.deliver(records[0::3])
    source.deliver(records[1::3])
    partial_rows = collect_sorted_tuples(
        make_job(spark, str(output_dir)).catch_up(source.stream())
    )

    # Simulate a crash after the second micro-batch is written but before its checkpoint commit.
    for file_name in ("1", ".1.crc"):
        (output_dir / "progress" / "commits" / file_name).unlink()
    source.deliver(records[2::3])
    return partial_rows, collect_sorted_tuples(
        make_job(spark, str(output_dir)).catch_up(source.stream())
    )


@pytest.mark.parametrize(
    "job, query",
    [
        (CleanExport, stream_clean_export),
        (TopCalories, stream_top_calories),
        (BrandDailyCounts, stream_brand_daily_counts),
        (CategoryStats, stream_category_stats),
    ],
)
def test_edit_streams_resume_from_checkpoint(spark, awkward_dir, tmp_path, job, query):
    partial_rows, final_rows = run_with_restart(
        spark, awkward_dir, "product_edits", tmp_path, job
    )
    expected = run_sql(awkward_dir, equivalent_sql(query))
    assert_same_rows(final_rows, zip(*expected.to_pydict().values()))
    assert partial_rows and partial_rows != final_rows


def test_line_ingest_resumes_from_checkpoint(spark, awkward_dir, tmp_path):
    def make_job(spark, output_dir):
        return LineIngest(spark, output_dir, tables.dump_files(spark, awkward_dir))

    _, final_rows = run_with_restart(
        spark, awkward_dir, "dump_lines", tmp_path, make_job
    )
    expected = run_sql(awkward_dir, equivalent_sql(stream_ingest_lines))
    assert_same_rows(final_rows, zip(*expected.to_pydict().values()))


@pytest.mark.parametrize(
    "kind, query",
    [(StreamingCatalog, upsert_catalog), (EditOutlierDetector, stream_suspect_edits)],
)
def test_streams_bootstrapped_from_dump_resume(
    spark, awkward_dir, tmp_path, kind, query
):
    def make_job(spark, output_dir):
        return kind(spark, output_dir, tables.product_dump(spark, awkward_dir))

    partial_rows, final_rows = run_with_restart(
        spark, awkward_dir, "product_edits", tmp_path, make_job
    )
    expected = run_sql(awkward_dir, equivalent_sql(query))
    assert_same_rows(final_rows, zip(*expected.to_pydict().values()))
    assert partial_rows and partial_rows != final_rows
    if kind is EditOutlierDetector:
        assert set(partial_rows) < set(final_rows)


def assert_one_edit_per_product(rows, data_dir):
    edits = set(zip(*run_sql(data_dir, NAMED_EDITS_SQL).to_pydict().values()))
    assert set(rows) <= edits
    assert sorted(row[:2] for row in rows) == sorted({row[:2] for row in edits})


def test_new_products_are_deduplicated_and_append_only(spark, awkward_dir, tmp_path):
    partial_rows, final_rows = run_with_restart(
        spark, awkward_dir, "product_edits", tmp_path, NewProducts
    )
    assert_one_edit_per_product(final_rows, awkward_dir)
    assert set(partial_rows) < set(final_rows)


def test_deduplicates_products_across_full_table(spark, any_dir):
    assert_one_edit_per_product(
        collect_sorted_tuples(stream_dedupe_products(spark, any_dir)), any_dir
    )


def test_category_stats_exclude_superseded_values_and_empty_categories(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "product_edits")
    source.deliver([edit(1, "a", 1, fat_100g="1e30"), edit(2, "b", 1, fat_100g="0.25")])
    source.deliver(
        [
            edit(3, "c", 1, categories="Gone", sodium_100g="1"),
            edit(4, "a", 3, fat_100g="1"),
        ]
    )
    source.deliver([edit(5, "c", 5, is_delete=True), edit(6, "a", 2, fat_100g="7")])
    source.deliver([edit(7, "c", 4, categories="Gone")])
    stats = CategoryStats(spark, str(tmp_path / "job")).catch_up(source.stream())
    assert collect_sorted_tuples(stats) == [("Spreads", None, None, 0.625, None, 2)]


def test_small_batch_reads_only_affected_bucket_and_retains_two_versions(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "product_edits")
    output_dir = tmp_path / "job"
    source.deliver([edit(n, str(n), 1, fat_100g="1") for n in range(1000)])
    CategoryStats(spark, str(output_dir)).catch_up(source.stream())
    bucket_files = list(output_dir.glob("products/*/*.parquet"))
    unaffected_files = [
        file
        for file in bucket_files
        if "7" not in pq.read_table(file)["code"].to_pylist()
    ]
    assert len(unaffected_files) == len(bucket_files) - 1 > 8
    for file in unaffected_files:
        # Deliberately corrupt the file so the job fails if it reads this bucket.
        file.write_bytes(b"not Parquet")

    for day in (2, 3, 4):
        source.deliver([edit(1000 + day, "7", day, fat_100g=str(1000 * day + 1))])
    stats = CategoryStats(spark, str(output_dir)).catch_up(source.stream())
    assert collect_sorted_tuples(stats) == [("Spreads", None, None, 5.0, None, 1000)]
    assert len(list(output_dir.glob("products/*/*.parquet"))) == len(bucket_files) + 1
    assert len(list(output_dir.glob("result/*"))) == 2


def test_line_ingest_maps_fields_to_header_columns(spark, tmp_path):
    header = {
        "file_id": 1,
        "file_name": "one",
        "header_line": "net weight\t product name \tcode",
    }
    lines = ["5\tJam\t007", "too\tshort", ""]
    source = FileStreamSource(spark, tmp_path, "dump_lines")
    source.deliver(
        {"line_id": n, "file_id": 1, "line_text": line} for n, line in enumerate(lines)
    )
    job = LineIngest(
        spark, str(tmp_path / "job"), make_dataframe(spark, "dump_files", [header])
    )
    assert collect_sorted_tuples(job.catch_up(source.stream())) == [(1, "one", 1, 1, 1)]
    assert collect_sorted_tuples(
        job.loaded(), "code", "product_name", "brands", "other_cells"
    ) == [("007", "Jam", None, {"net_weight": "5"})]
    assert collect_sorted_tuples(job.quarantined()) == [(1, 1, "too\tshort")]
