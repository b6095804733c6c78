"""Fit a linear regression of the nutrition score on the four nutrients."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import fits_in_100g
from larder.operators.rows import all_of
from larder.plans.products import cleaned_products
from larder.schema import NUTRIENT_COLUMNS
from larder.workspace import checkpoint

_SCORE = "nutriscore_score"
_VARIABLES = (*NUTRIENT_COLUMNS, _SCORE)
_TERMS = ("intercept", *NUTRIENT_COLUMNS)

# Nutrients that are collinear within this tolerance are treated as perfectly collinear.
_RANK_TOLERANCE = 1e-12


def fit_score(products: DataFrame) -> DataFrame:
    """Return the least-squares ``coefficient`` per ``term``, with the product count and ``rmse``.

    Spark aggregates the means and covariances, leaving a 4x4 system to solve on the driver.
    A second pass computes the residuals.
    """
    is_valid = F.isnotnull(_SCORE) & all_of(map(fits_in_100g, NUTRIENT_COLUMNS))
    valid_df = checkpoint(products.select(*_VARIABLES)).filter(is_valid)
    moments = valid_df.agg(F.count("*").alias("n_rows"), *_moments()).first()
    weights = (
        _solve_least_squares(moments) if moments["n_rows"] else [None] * len(_TERMS)
    )

    intercept, *slopes = (F.lit(weight).cast("double") for weight in weights)
    fitted = sum(
        (slope * F.col(name) for slope, name in zip(slopes, NUTRIENT_COLUMNS)),
        intercept,
    )
    terms = F.map_from_arrays(F.lit(list(_TERMS)), F.array(intercept, *slopes))
    return valid_df.agg(
        F.count("*").alias("n_products"),
        F.sqrt(F.avg((F.col(_SCORE) - fitted) ** 2)).alias("rmse"),
    ).select(F.explode(terms).alias("term", "coefficient"), "n_products", "rmse")


def _moments() -> list[Column]:
    pairs = combinations_with_replacement(_VARIABLES, 2)
    return [
        F.array(*map(F.avg, _VARIABLES)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances"),
        F.array(*(F.min(name) < F.max(name) for name in NUTRIENT_COLUMNS)).alias(
            "varies"
        ),
    ]


def _solve_least_squares(moments: Mapping[str, list]) -> list[float]:
    """Return the intercept and slopes of the minimum-norm fit. Constant features get slope 0."""
    covariance = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    upper = np.triu_indices(len(_VARIABLES))
    covariance[upper] = covariance.T[upper] = moments["covariances"]
    stddev = np.sqrt(covariance.diagonal()[:-1])
    scale = np.divide(
        1, stddev, out=np.zeros_like(stddev), where=moments["varies"] & (stddev > 0)
    )

    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    target = covariance[:-1, -1] * scale
    slopes = np.linalg.lstsq(correlation, target, rcond=_RANK_TOLERANCE)[0] * scale
    *mean_nutrients, mean_score = moments["means"]
    return [float(mean_score - slopes @ mean_nutrients), *slopes.tolist()]


def fit_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each nutrient's contribution to the nutrition score."""
    return fit_score(cleaned_products(spark, data_dir))
