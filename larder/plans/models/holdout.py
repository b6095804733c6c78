"""Split labeled rows into training and holdout sets for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.reporting import JobResult, finish
from larder.schema import ROW_ID
from larder.workspace import checkpoint_with_metrics

# One in every N labeled rows is held out from training.
HOLDOUT_MODULUS = 5


def with_holdout_flag(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``held_out`` flag that is deterministic across runs."""
    return df.withColumn(
        "held_out", F.isnotnull(label_col) & (F.col(ROW_ID) % HOLDOUT_MODULUS == 0)
    )


def is_training_row(label_col: str) -> Column:
    """Return whether a row is labeled and not held out."""
    return F.isnotnull(label_col) & ~F.col("held_out")


def evaluate_predictions(
    job: str, df: DataFrame, label_col: str, prediction_col: str
) -> JobResult:
    """Return the predictions for all rows and report accuracy on the holdout set."""
    is_correct = (F.col(label_col) == F.col(prediction_col)).cast("double")
    predictions, metrics = checkpoint_with_metrics(
        df.select(ROW_ID, label_col, "held_out", prediction_col),
        n_held_out=F.count_if("held_out"),
        accuracy=F.avg(F.when(F.col("held_out"), is_correct)),
    )
    return finish(job, predictions, **metrics)
