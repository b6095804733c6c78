"""Predict a nutrition grade from the four nutrients."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import fits_in_100g, to_grade
from larder.operators.rows import all_of
from larder.plans.models.holdout import (
    evaluate_predictions,
    is_training_row,
    with_holdout_flag,
)
from larder.plans.products import cleaned_products
from larder.reporting import JobResult
from larder.schema import GRADES, NUTRIENT_COLUMNS, ROW_ID
from larder.workspace import checkpoint_with_metrics

TREE_DEPTH = 8
TREE_BINS = 64


def propose_grades(products: DataFrame) -> JobResult:
    """Return a ``predicted_grade`` for every product with all four nutrients in the valid range.

    Grades are defined by nutrient thresholds, which a decision tree can learn directly while
    staying robust to outliers from unit errors. Falls back to the middle grade if there is no
    training data.
    """
    valid_df = products.filter(all_of(map(fits_in_100g, NUTRIENT_COLUMNS))).select(
        ROW_ID, to_grade().alias("known_grade"), *NUTRIENT_COLUMNS
    )
    is_training = is_training_row("known_grade")
    df, metrics = checkpoint_with_metrics(
        with_holdout_flag(valid_df, "known_grade"), n_training=F.count_if(is_training)
    )
    df = df.withColumn("features", array_to_vector(F.array(*NUTRIENT_COLUMNS)))

    grades = F.lit(list(GRADES))
    if metrics["n_training"]:
        label = F.array_position(grades, F.col("known_grade")) - 1
        classifier = DecisionTreeClassifier(
            maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=0
        )
        model = classifier.fit(
            df.filter(is_training).select("features", label.alias("label"))
        )
        df = model.setRawPredictionCol("").setProbabilityCol("").transform(df)
    else:
        df = df.withColumn("prediction", F.lit(len(GRADES) // 2))
    predictions = df.withColumn(
        "predicted_grade", F.get(grades, F.col("prediction").cast("int"))
    )
    return evaluate_predictions(
        "propose_grades", predictions, "known_grade", "predicted_grade"
    )


def predict_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nutrition grades with a model trained on the products that already have one."""
    return propose_grades(cleaned_products(spark, data_dir)).rows
