"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.concurrency import run_concurrently
from tillwright.functions.frames import cached, named_struct
from tillwright.functions.learning import (
    SEED,
    repartition_deterministically,
    build_z_score_columns,
)
from tillwright.operators import rfm
from tillwright.sources.scratch import materialize, materialized
from tillwright.sources.tables import Tables


def _fit_best_centroids(points: DataFrame, k: int, restarts: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means fit; a single fit can hit a poor local optimum."""
    num_points = points.count()
    if num_points <= k:
        return sorted(row.point for row in points.collect())
    training_df = repartition_deterministically(points, ["point"], num_points).select(
        array_to_vector("point").alias("features"), "weight"
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, weightCol="weight", seed=seed, initSteps=k, maxIter=100, tol=2e-3
        )
        return kmeans.fit(training_df)

    with cached(training_df):
        models = run_concurrently(
            points.sparkSession, range(SEED, SEED + restarts), fit
        ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid_index(
    point: list[Column], centroids: list[list[float]]
) -> Column:
    """Return the index of the centroid nearest to a point."""
    distances = (
        named_struct(
            distance=sum((x - c) ** 2 for x, c in zip(point, centroid)), index=index
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))["index"]


def rfm_clusters(star: Tables, k: int = 4, restarts: int = 3) -> DataFrame:
    """Assign customers with non-null recency to ``k`` clusters, numbered by ascending mean spend.

    Frequency and spend are long-tailed, so they are log-transformed. All three features are then
    standardised. The model is fitted without sampling or rounding, on deduplicated points weighted
    by their count, and each customer is assigned to the nearest centroid.
    """
    customers = materialize(
        rfm.rfm_base(star).filter(F.isnotnull("recency_days")), "rfm"
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(None).cast("int"))

    features = {
        "r": F.col("recency_days"),
        "f": F.log("frequency"),
        "m": F.log("monetary"),
    }
    scaled = customers.withColumns(build_z_score_columns(customers, features))
    point = [F.col(name) for name in features]
    points = scaled.groupBy(F.array(*point).alias("point")).agg(
        F.count("*").alias("weight")
    )
    with materialized(points, "rfm-points") as distinct_points:
        centroids = _fit_best_centroids(distinct_points, k, restarts)

    assignments = scaled.withColumn("centre", _nearest_centroid_index(point, centroids))
    mean_spend = (
        assignments.groupBy("centre").agg(F.avg("monetary").alias("mean")).collect()
    )
    indices_by_spend = [
        group.centre
        for group in sorted(mean_spend, key=lambda row: (row.mean, row.centre))
    ]
    cluster = F.array_position(F.lit(indices_by_spend), F.col("centre")).cast("int")
    return assignments.select(*customers.columns, cluster.alias("cluster"))
