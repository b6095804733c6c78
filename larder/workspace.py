"""Helpers for keeping intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from larder.sources.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if root is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(root or _create_local_temp_folder())
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder path and delete the folder on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``metrics`` during the next action on ``rows``.

    Call this after the plan's last shuffle: only there does Spark count each row exactly once
    when tasks are retried.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregates in ``metrics`` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def written_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    Unlike a checkpoint, a Parquet table supports column pruning and has accurate size statistics,
    so size estimates do not compound across loop iterations.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _create_local_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="larder-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
