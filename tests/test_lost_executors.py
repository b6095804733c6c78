"""Check that job results are unchanged when all executor state is lost between steps."""

import pytest

from larder.plans.analysis.rankings import calorie_ranking
from larder.plans.changes.history import product_history
from larder.plans.quality.duplicates import duplicate_clusters
from tests.support import assert_matches_sql


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query", [calorie_ranking, product_history, duplicate_clusters]
)
def test_recovers_from_executor_loss_after_each_checkpoint(
    spark, awkward_dir, as_if_large, monkeypatch, query
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    assert_matches_sql(spark, query, awkward_dir)
