"""Customer segments found by clustering recency, frequency and monetary value.

Instead of fixed score rules, customers are grouped by k-means (Spark ML, fit
on the executors) over standardised log-scaled (Recency, Frequency, Monetary).
Clusters are then ranked by value - a centroid with recent, frequent, high
spending ranks first - and named by that rank, so the labels do not depend on
the arbitrary cluster ids the algorithm assigns.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import to_double
from starmart.plans.customers import rfm_values

# Names of the value ranks, best first; with more clusters than names the rest are numbered.
SEGMENT_NAMES = ("Top Value", "High Value", "Steady", "Fading", "Dormant")


def _segment_name(rank: int) -> str:
    return SEGMENT_NAMES[rank - 1] if rank <= len(SEGMENT_NAMES) else f"Segment {rank}"


def rfm_cluster_segments(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, k: int = 4, seed: int = 42, as_of=None
) -> DataFrame:
    """Each buying customer's RFM values, k-means cluster, the cluster's value rank and its name."""
    values = rfm_values(fact, dim_customer, dim_date, as_of).select(
        "CustomerKey", "CustomerName", "Recency", "Frequency", to_double("_monetary").alias("Monetary")
    )
    logged = values.select(
        "*",
        F.log1p(F.greatest(F.col("Recency"), F.lit(0))).alias("_r"),
        F.log1p("Frequency").alias("_f"),
        F.log1p(F.greatest(F.col("Monetary"), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="Cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    training = logged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(training)
    finally:
        training.unpersist()
    centers = model.stages[-1].clusterCenters()
    # Value of a centroid in standardised units: recent (low recency), frequent, high spending.
    value = {i: -c[0] + c[1] + c[2] for i, c in enumerate(centers)}
    ranked = sorted(value, key=lambda i: (-value[i], i))
    spark: SparkSession = fact.sparkSession
    ranks = spark.createDataFrame(
        [(i, r + 1, _segment_name(r + 1)) for r, i in enumerate(ranked)], "Cluster int, ClusterRank int, Segment string"
    )
    clustered = model.transform(logged).select("CustomerKey", "CustomerName", "Recency", "Frequency", "Monetary", "Cluster")
    return clustered.join(F.broadcast(ranks), "Cluster").select(
        "CustomerKey", "CustomerName", "Recency", "Frequency", "Monetary", "Cluster", "ClusterRank", "Segment"
    )
