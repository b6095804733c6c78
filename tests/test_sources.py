"""Test write/read round trips for each storage format. The edge-case strings are synthetic."""

import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from larder.sources.category_folders import CategoryPartitionedStore
from larder.sources.folders import exists
from larder.sources.keyed_store import KeyedStore
from larder.sources.tables import store_table
from larder.workspace import (
    SHARED_FOLDER_SETTING,
    scratch_folder,
    shared_folder,
    temporary_folder,
)
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import SimulatedJobFailure, collect_sorted_tuples


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = random.Random(6)
    fragments = [*'"""\\,\t\n\r #a', "\0", "\r\n", "\ufeff", "\x85", "\x1a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)),
    ]
    rows = [(text, rng.choice(texts), rng.choice(EDGE_CASE_TEXTS)) for text in texts]
    rows += [(text, text, text) for text in [*texts, "x" * 2_000_000]]
    return spark.createDataFrame(rows, "a string, b string, c string")


def test_categories_round_trip_and_overwrite_removes_stale_partitions(
    spark, tmp_path, monkeypatch
):
    categories = [
        "",
        " ",
        "a ",
        "007",
        "7",
        "null",
        "__HIVE_DEFAULT_PARTITION__",
        "\u98df" * 100,
    ]
    df = spark.createDataFrame(
        [
            (None, "Jam", category, year)
            for category in categories
            for year in (None, 2020)
        ],
        "code string, product_name string, categories string, year int",
    )
    store = CategoryPartitionedStore(spark, str(tmp_path), df.schema)
    store.write(df.withColumn("categories", F.lit("Old")))
    store.write(df)
    assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(df)
    assert not (tmp_path / "categories=Old").exists()
    assert list((tmp_path / "categories=007" / "year=2020").glob("*.snappy.parquet"))

    subset_df = df.filter("categories IN ('', '7') AND year IS NULL")
    assert collect_sorted_tuples(store.read(subset_df)) == collect_sorted_tuples(
        subset_df
    )
    monkeypatch.setattr("larder.sources.category_folders._MAX_NAMED_FOLDERS", 1)
    assert collect_sorted_tuples(store.read(subset_df)) == collect_sorted_tuples(
        subset_df
    )


def test_store_can_only_truncate_its_own_files(spark, tmp_path):
    df = spark.createDataFrame(
        [("Jam", "Two words", 1)], "n string, categories string, year int"
    )
    store, other_store = (
        CategoryPartitionedStore(spark, str(tmp_path / name), df.schema)
        for name in ("a b", "a")
    )
    store.write(df)
    with pytest.raises(ValueError, match="not part of the store"):
        other_store.empty_files(store.read(with_file=True))
    store.empty_files(store.read(with_file=True))
    assert spark.read.parquet(store.folder).count() == 0


class TestKeyedStore:
    schema = StructType().add("key", "string").add("version", "integer")

    @pytest.fixture
    def store(self, spark, tmp_path):
        return KeyedStore(spark, str(tmp_path), self.schema, ["key"], ["version"])

    def rows(self, spark, *rows):
        return spark.createDataFrame(list(rows), self.schema)

    def test_upserts_small_batches_without_rewriting_snapshot(
        self, spark, store, tmp_path, either_size
    ):
        store.replace(self.rows(spark, *((str(n), 5) for n in range(3000))))
        assert store.merge(
            self.rows(spark, ("1", 7), ("1", 6), ("2", 4), (None, 1)), "first"
        )
        assert store.merge(self.rows(spark, (None, 2), ("1", 6)), "second")
        assert collect_sorted_tuples(store.read().filter("version != 5")) == [
            (None, 2),
            ("1", 7),
        ]
        assert store.read().count() == 3001
        assert len(list(tmp_path.glob("*/snapshot"))) == 1

    def test_skips_replayed_batch_after_compaction(self, spark, store, tmp_path):
        assert collect_sorted_tuples(store.read()) == []
        store.merge(self.rows(spark, ("a", 1)), "1")
        previous_df = store.read()
        store.merge(self.rows(spark, ("a", 2), ("b", 1)), "2")
        assert len(list(tmp_path.glob("*/snapshot"))) == 1
        assert not store.merge(self.rows(spark, ("a", 9)), "1")
        assert collect_sorted_tuples(store.read()) == [("a", 2), ("b", 1)]
        assert collect_sorted_tuples(previous_df) == [("a", 1)]

    def test_ignores_uncommitted_writes(self, spark, store, tmp_path):
        store.replace(self.rows(spark, ("a", 1)))
        for folder in ("generation-000001/batch-cut", "generation-000002/snapshot"):
            self.rows(spark, ("half", 1)).write.parquet(str(tmp_path / folder))
        assert collect_sorted_tuples(store.read()) == [("a", 1)]
        store.merge(self.rows(spark, ("whole", 1)), "cut")
        assert collect_sorted_tuples(store.read()) == [("a", 1), ("whole", 1)]


def test_scratch_folders_are_unique_paths_under_shared_folder(spark):
    assert spark.conf.get(SHARED_FOLDER_SETTING) in scratch_folder(spark, "x")
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


def test_temporary_folder_is_deleted_on_job_failure(spark):
    with pytest.raises(SimulatedJobFailure), temporary_folder(spark, "x") as folder:
        store_table(spark.range(1), folder)
        raise SimulatedJobFailure
    assert not exists(spark, folder) and exists(spark, shared_folder(spark))


def test_local_session_defaults_to_temporary_folder_deleted_at_exit(monkeypatch):
    checkpoint_dirs, exit_handlers = [None], []
    monkeypatch.setattr(
        "atexit.register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = Path(shared_folder(SimpleNamespace(sparkContext=context, conf={})))
    assert folder.is_dir()
    (clean_up,) = exit_handlers
    clean_up()
    assert not folder.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
