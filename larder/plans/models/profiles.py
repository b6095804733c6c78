"""Cluster products by nutrient composition, regardless of category."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import fits_in_100g
from larder.operators.rows import all_of
from larder.plans.products import cleaned_products
from larder.schema import ENERGY_COLUMNS, ROW_ID
from larder.workspace import checkpoint, checkpoint_with_metrics

N_CLUSTERS = 8

_CENTROID_COLUMNS = ("centre_sugars", "centre_fat", "centre_proteins")

_Centroid = Sequence[float]


def cluster_by_nutrients(
    products: DataFrame, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Return each product's ``cluster_no`` and centroid by k-means on sugars, fat and proteins."""
    is_in_range = all_of(map(fits_in_100g, ENERGY_COLUMNS))
    points = checkpoint(products.select(ROW_ID, *ENERGY_COLUMNS)).filter(is_in_range)
    centroids = _reseed_empty_clusters(
        points, _fit_centroids(points, n_clusters), n_clusters
    )
    coordinates = [
        F.get(F.lit(list(axis_values)), F.col("cluster_no")).alias(name)
        for name, axis_values in zip(_CENTROID_COLUMNS, zip(*centroids))
    ]
    return _assign_clusters(points, centroids).select(
        ROW_ID, "cluster_no", *coordinates
    )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[_Centroid]:
    """Run count-weighted k-means on the means of one-gram bins, at most 101**3 of them."""
    bins = points.groupBy(*map(F.floor, ENERGY_COLUMNS)).agg(
        array_to_vector(F.array(*map(F.avg, ENERGY_COLUMNS))).alias("features"),
        F.count("*").alias("weight"),
    )
    bins, metrics = checkpoint_with_metrics(
        bins.select("features", "weight"), n_cells=F.count("*")
    )
    if metrics["n_cells"] <= n_clusters:
        means = sorted(row.features.toArray().tolist() for row in bins.take(n_clusters))
        return means or [[0.0] * len(ENERGY_COLUMNS)]
    model = KMeans(k=n_clusters, weightCol="weight", seed=0).fit(bins)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[_Centroid], n_clusters: int
) -> list[_Centroid]:
    """Reseed empty clusters with the points farthest from their assigned centroid."""
    while True:
        farthest = F.max(F.struct("squared_distance", *ENERGY_COLUMNS)).alias("worst")
        clusters = (
            _assign_clusters(points, centroids)
            .groupBy("cluster_no")
            .agg(farthest)
            .collect()
        )
        max_squared_distance, *point = max(
            (cluster.worst for cluster in clusters), default=[0]
        )
        if len(clusters) == n_clusters or max_squared_distance == 0:
            return centroids
        centroids = [
            *(centroids[cluster.cluster_no] for cluster in sorted(clusters)),
            point,
        ]


def _assign_clusters(points: DataFrame, centroids: Sequence[_Centroid]) -> DataFrame:
    def squared_distance(centroid: _Centroid) -> Column:
        deltas = [
            F.col(name) - coordinate
            for name, coordinate in zip(ENERGY_COLUMNS, centroid)
        ]
        return sum(delta * delta for delta in deltas)

    min_distance = F.array_min("distances")
    return points.withColumn(
        "distances", F.array(*map(squared_distance, centroids))
    ).withColumns(
        {
            "squared_distance": min_distance,
            "cluster_no": (F.array_position("distances", min_distance) - 1).cast("int"),
        }
    )


def nutrient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cleaned products into eight nutrient profiles."""
    return cluster_by_nutrients(cleaned_products(spark, data_dir))
