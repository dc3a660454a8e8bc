"""Customer value clusters from recency, frequency and net spend (RFM).

Features are computed per customer with one aggregate over the customer
sales fact.  They are log-scaled where heavy-tailed, standardised, and
clustered with Spark MLlib's k-means, which iterates (a distributed pass per
iteration, with only the k centres on the driver) until the centres stop
moving.  Clusters are numbered by mean net spend, 1 being the most valuable.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def rfm_features(customer_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer: recency_days, frequency (orders) and monetary (net spend).

    Recency counts days from the customer's last purchase to the last
    purchase date in the fact, so the result does not depend on the run date.
    """
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    per_customer = customer_fact.groupBy("customer_id").agg(
        F.max(day).alias("last_day"),
        F.sum("number_of_transactions").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    newest = customer_fact.agg(F.max(day).alias("newest"))
    with_newest = per_customer.join(F.broadcast(newest), how="left")
    return with_newest.select(
        "customer_id",
        F.datediff("newest", "last_day").alias("recency_days"),
        "frequency",
        "monetary",
    ).join(customers.select("customer_id", "company_name"), "customer_id")


def value_clusters(
    features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50, tol: float = 1e-6
) -> DataFrame:
    """Assign each customer a cluster 1..k; 1 has the highest mean net spend.

    A run that has not settled within ``max_iter`` iterations is repeated
    with twice as many.
    """
    prepared = materialize(features).select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    vectors = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(prepared)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(
        vectors
    )
    while True:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(scaled)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 2
    assigned = model.transform(scaled)
    # One row per cluster: the ranking window is bounded by k.
    rank = (
        assigned.groupBy("prediction")
        .agg(F.avg(F.col("monetary").cast("double")).alias("mean_spend"))
        .withColumn(
            "cluster",
            F.row_number().over(Window.orderBy(F.col("mean_spend").desc(), "prediction")).cast("int"),
        )
    )
    return assigned.join(F.broadcast(rank.select("prediction", "cluster")), "prediction").select(
        "customer_id", "company_name", "recency_days", "frequency", "monetary", "cluster"
    )
