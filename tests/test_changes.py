"""Change feed merge tests: arbitrary batching, idempotency and failure recovery."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from larder.plans.changes.catalog import Catalog, update_catalog
from larder.plans.changes.comparison import summarize_nutrient_changes
from larder.plans.changes.feed import compute_delivery_metrics
from larder.plans.changes.history import (
    build_version_history,
    compute_daily_sizes,
    find_reverted_changes,
)
from larder.plans.changes.refresh import PartitionedCatalog
from larder.settings import BROADCAST_BYTES, session_settings
from larder.sources.category_folders import LARGE_FILE_BYTES, CategoryPartitionedStore
from tests.support import (
    FEED_START,
    SimulatedJobFailure,
    make_product_dump,
    edit,
    make_dataframe,
    product,
    stages_run,
    fail_before_success_marker,
    collect_sorted_tuples,
)

RECORDS = [
    product(code="kept", categories="Quiet"),
    product(code="kept", categories="Duplicate"),
    product(code="moved", categories="Emptied"),
    product(code="deleted"),
    product(code="revived"),
    product(code="bystander"),
]
EDITS = [
    edit(1, "moved", 0, categories="Entered"),
    edit(2, "deleted", 5, is_delete=True),
    edit(3, "revived", 1, is_delete=True),
    edit(4, None, 2),
    edit(5, "unknown", 30, is_delete=True),
    edit(6, "revived", 30),
    edit(7, "revived", 30, categories="Entered"),
    edit(8, "deleted", 4, received=60),
]
EXPECTED_FINAL_ROWS = [
    ("bystander", "Spreads"),
    ("kept", "Quiet"),
    ("moved", "Entered"),
    ("revived", "Entered"),
]


@pytest.fixture
def dump(spark):
    return make_product_dump(spark, RECORDS)


def feed(spark, edits=EDITS):
    return make_dataframe(spark, "product_edits", edits)


def get_parquet_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


class TestCatalog:
    def test_merge_is_idempotent(self, spark, dump, tmp_path):
        first_run = update_catalog(dump, feed(spark), str(tmp_path))
        assert len(first_run.report["merged_batches"]) == 3
        assert (
            collect_sorted_tuples(first_run.rows, "code", "categories")
            == EXPECTED_FINAL_ROWS
        )
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "quarantine")), "edit_id"
        ) == [(4,)]

        mtimes = get_parquet_mtimes(tmp_path)
        assert (
            update_catalog(dump, feed(spark), str(tmp_path)).report["merged_batches"]
            == []
        )
        assert get_parquet_mtimes(tmp_path) == mtimes

    def test_merges_overlapping_and_out_of_order_batches(self, spark, dump, tmp_path):
        for batch in (EDITS[6:], EDITS[1:7], EDITS[:2]):
            result = update_catalog(dump, feed(spark, batch), str(tmp_path))
        assert (
            collect_sorted_tuples(result.rows, "code", "categories")
            == EXPECTED_FINAL_ROWS
        )

    def test_edit_without_barcode_is_quarantined_once(self, spark, dump, tmp_path):
        for batch in (EDITS[2:4], EDITS[:4] * 2):
            update_catalog(dump, feed(spark, batch), str(tmp_path))
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "quarantine")), "edit_id"
        ) == [(4,)]

    def test_feed_is_scanned_twice_regardless_of_batch_count(
        self, spark, dump, tmp_path
    ):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        edits_df = feed(spark).mapInArrow(count_rows, feed(spark).schema)
        result = update_catalog(dump, edits_df, str(tmp_path), batch_days=1)
        assert (len(result.report["merged_batches"]), rows_read.value) == (
            6,
            2 * len(EDITS),
        )

    def test_failed_merge_hides_uncommitted_batch_and_resumes(
        self, spark, dump, tmp_path
    ):
        with fail_before_success_marker("batch-2026-01-22"), pytest.raises(
            SimulatedJobFailure
        ):
            update_catalog(dump, feed(spark), str(tmp_path))
        assert (
            collect_sorted_tuples(
                Catalog(spark, str(tmp_path)).products(), "code", "categories"
            )
            == EXPECTED_FINAL_ROWS[:3]
        )

        resumed_run = update_catalog(dump, feed(spark), str(tmp_path))
        assert len(resumed_run.report["merged_batches"]) == 2
        assert (
            collect_sorted_tuples(resumed_run.rows, "code", "categories")
            == EXPECTED_FINAL_ROWS
        )


class TestFolderCatalog:
    @pytest.fixture
    def catalog(self, spark, dump, tmp_path):
        catalog = PartitionedCatalog(spark, str(tmp_path))
        catalog.start_from(dump)
        return catalog

    def test_rewrites_only_affected_partitions(self, spark, catalog, tmp_path):
        unaffected_mtimes = get_parquet_mtimes(
            tmp_path / "products" / "categories=Quiet"
        )
        assert catalog.refresh(feed(spark)) == 3
        assert (
            collect_sorted_tuples(catalog.products(), "code", "categories")
            == EXPECTED_FINAL_ROWS
        )
        assert (
            collect_sorted_tuples(
                spark.read.parquet(str(tmp_path / "products")), "code", "categories"
            )
            == EXPECTED_FINAL_ROWS
        )
        assert (
            get_parquet_mtimes(tmp_path / "products" / "categories=Quiet")
            == unaffected_mtimes
            != {}
        )

        mtimes = get_parquet_mtimes(tmp_path)
        assert catalog.refresh(feed(spark)) == 0
        assert get_parquet_mtimes(tmp_path) == mtimes

    def test_ignores_stale_edit_in_later_refresh(self, spark, catalog):
        catalog.refresh(feed(spark, EDITS[:4]))
        catalog.refresh(feed(spark, EDITS[4:]))
        assert (
            collect_sorted_tuples(catalog.products(), "code", "categories")
            == EXPECTED_FINAL_ROWS
        )

    def test_recovers_all_products_after_failed_partition_overwrite(
        self, spark, catalog, monkeypatch
    ):
        def truncate_and_fail(store, products):
            store.empty_files(
                store.read(with_file=True).filter(F.col("categories") != "Quiet")
            )
            raise SimulatedJobFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(
                CategoryPartitionedStore, "replace_folders", truncate_and_fail
            )
            catalog.refresh(feed(spark))
        assert collect_sorted_tuples(catalog.products(), "code") == [("kept",)]

        catalog.refresh(feed(spark))
        assert (
            collect_sorted_tuples(catalog.products(), "code", "categories")
            == EXPECTED_FINAL_ROWS
        )

    def test_ignores_stale_edit_after_failed_ledger_commit(self, spark, catalog):
        with fail_before_success_marker("batch-"), pytest.raises(SimulatedJobFailure):
            catalog.refresh(feed(spark, EDITS[:7]))
        assert catalog.refresh(feed(spark, EDITS[7:])) == 0
        assert (
            collect_sorted_tuples(catalog.products(), "code", "categories")
            == EXPECTED_FINAL_ROWS
        )

    def test_does_not_read_unaffected_partitions(self, spark, catalog, tmp_path):
        for file in get_parquet_mtimes(tmp_path / "products" / "categories=Quiet"):
            # Deliberately corrupt the file so that reading it would fail the job.
            file.write_bytes(b"not Parquet")
        assert catalog.refresh(feed(spark, EDITS[:1])) == 2
        assert (
            catalog.refresh(feed(spark, [edit(9, "moved", 1, categories="Emptied")]))
            == 2
        )


def test_unchanged_rows_in_large_partitions_are_shuffled_in_full_only_once(
    spark, tmp_path
):
    records = [product(code=str(n % 2900), brands=str(n)) for n in range(3000)]
    edits = [edit(n, str(n), 1, categories="Moved") for n in range(50, 150)]
    catalog = PartitionedCatalog(spark, str(tmp_path))
    settings = {BROADCAST_BYTES.key: 1000, LARGE_FILE_BYTES.key: 1000}
    with session_settings(spark, settings), stages_run(spark) as stages:
        catalog.start_from(make_product_dump(spark, records))
        assert catalog.refresh(feed(spark, edits)) == 2
    expected = {str(n): ("Spreads", str(n)) for n in range(2900)}
    expected |= {str(n): ("Moved", "Acme") for n in range(50, 150)}
    actual = collect_sorted_tuples(catalog.products(), "code", "categories", "brands")
    assert actual == sorted((code, *values) for code, values in expected.items())
    # The other three shuffles carry few columns: barcode count, ledger count and ledger lookup.
    assert sum(stage.shuffleWriteRecords() > 2000 for stage in stages) <= 4


def test_build_version_history(spark, either_size):
    edits = [edit(n, "1", n, countries=str(n)) for n in range(1, 20)]
    edits += [edit(20, "1", 20, brands="Lost tie"), edit(21, "1", 20, brands=None)]
    edits += [edit(n, "1", n, is_delete=True) for n in range(22, 40)]
    edits += [edit(40, "1", 40, brands=None), edit(41, "2", 1, is_delete=True)]
    versions_df = build_version_history(
        make_product_dump(spark, [product(code="1")]), feed(spark, edits * 2)
    )
    day_20, day_22, day_40 = (FEED_START + timedelta(days=n) for n in (20, 22, 40))
    assert collect_sorted_tuples(
        versions_df, "code", "version_no", "brands", "valid_from", "valid_to"
    ) == [
        ("1", 1, "Acme", None, day_20),
        ("1", 2, None, day_20, day_22),
        ("1", 3, None, day_40, None),
    ]


def test_finds_only_changes_reverted_by_next_change(spark, either_size):
    edits = [edit(n, "1", n, product_name="Spam", brands=None) for n in range(1, 15)]
    edits += [edit(15, "1", 15), edit(16, "1", 16, is_delete=True), edit(17, "1", 17)]
    edits += [
        edit(18, "1", 18, brands="B"),
        edit(19, "1", 19, brands="C"),
        edit(20, "1", 20),
    ]
    edits += [edit(21, "new", 1), edit(22, "new", 2, is_delete=True)]
    reverted_df = find_reverted_changes(
        make_product_dump(spark, [product(code="1")]), feed(spark, edits)
    )
    day_1, day_15, day_16, day_17 = (
        FEED_START + timedelta(days=n) for n in (1, 15, 16, 17)
    )
    assert collect_sorted_tuples(reverted_df) == [
        ("1", day_1, day_15, "product_name,brands"),
        ("1", day_16, day_17, None),
    ]


def test_daily_category_sizes_use_event_date(spark, dump):
    sizes = collect_sorted_tuples(compute_daily_sizes(dump, feed(spark)))
    sizes = [
        (category, (day - FEED_START.date()).days, *counts)
        for category, day, *counts in sizes
    ]
    assert [row for row in sizes if row[0] == "Quiet"] == [
        ("Quiet", day, 0, 0, 1) for day in (0, 1, 2, 4, 5, 30)
    ]
    assert len(sizes) == 4 * 6 and ("Spreads", 4, 0, 0, 2) in sizes
    assert [row for row in sizes if row[2] or row[3]] == [
        ("Emptied", 0, 0, 1, 0),
        ("Entered", 0, 1, 0, 1),
        ("Entered", 30, 1, 0, 2),
        ("Spreads", 1, 0, 1, 2),
        ("Spreads", 5, 0, 1, 1),
    ]


def test_typo_correction_is_not_counted_as_reformulation(spark):
    sugars = {
        "less": ("30", "24"),
        "more": ("0", "0.5"),
        "typo": ("55", "5"),
        "same": ("9", "9"),
    }
    records = [
        product(code=code, sugars_100g=before) for code, (before, _) in sugars.items()
    ]
    edits = [edit(1, code, 1, sugars_100g=after) for code, (_, after) in sugars.items()]
    records.append(product(code="reused", sugars_100g="50"))
    edits.append(edit(2, "reused", 1, product_name="Tea", sugars_100g="10"))
    changes_df = summarize_nutrient_changes(
        make_product_dump(spark, records), feed(spark, edits)
    )
    assert collect_sorted_tuples(changes_df) == [
        ("Spreads", "sugars", 4, 1, 1, 1, pytest.approx(-5.5 / 3))
    ]


def test_delivery_metrics_are_grouped_by_arrival_date(spark):
    edits = [edit(1, "a", 10.5, received=10), edit(2, "a", 5, received=10.25)] * 2
    edits += [
        edit(3, None, 10),
        edit(4, None, 8.25, received=10.25),
        edit(5, "a", 10.75),
    ]
    assert compute_delivery_metrics(feed(spark, edits)).first().asDict() == {
        "day": FEED_START.date() + timedelta(days=10),
        "n_edits": 5,
        "n_repeats": 2,
        "n_codeless": 2,
        "n_early": 1,
        "n_late": 1,
        "n_overtaken": 1,
        "max_days_behind": 5,
    }
