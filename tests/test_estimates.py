"""Sketch-based estimates against brute-force answers, and the models' quality."""

from pyspark.sql import functions as F

from conftest import data_root
from starmart import jobs

ROOT = "sf0.01"


def test_distinct_customers_within_tolerance(spark):
    root = data_root(ROOT)
    m = jobs.Marts(spark, root)
    exact = (
        m.customer_sales.join(m.customers, "customer_id")
        .groupBy("country")
        .agg(F.count_distinct("customer_id").alias("n"))
    )
    exact = {r.country: r.n for r in exact.collect()}
    approx = {r.country: r.approx_customers for r in jobs.approx_distinct_customers_by_country(spark, root).collect()}
    assert set(exact) == set(approx)
    for country, n in exact.items():
        if n <= 50:
            assert approx[country] == n
        else:
            assert abs(approx[country] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark):
    root = data_root("odd")
    m = jobs.Marts(spark, root)
    values = (
        m.sales()
        .join(m.categories.select("category_id", "category_name"), "category_id")
        .select("category_name", (F.col("quantity_sold") * F.col("unit_price")).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .toPandas()
    )
    got = jobs.approx_line_value_quantiles(spark, root).toPandas().set_index("category_name")
    for name, group in values.groupby("category_name"):
        ordered = group["v"].sort_values().reset_index(drop=True)
        n = len(ordered)
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            estimate = got.loc[name, column]
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            rank = (ordered <= estimate).sum() - 1
            close = abs(estimate - ordered[exact_rank]) <= 0.01 * abs(ordered[exact_rank])
            assert abs(rank - exact_rank) <= 0.01 * n or close


def test_heavy_hitters_match_exact_counts(spark):
    root = data_root("odd")
    lines = jobs.Marts(spark, root).source("order_details")
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r for r in jobs.approx_top_products(spark, root).collect()}
    busiest = max(exact, key=exact.get)
    assert busiest in got
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
        if count < 0.005 * n:
            assert product not in got
    for product, row in got.items():
        assert abs(row.est_lines - exact[product]) <= 0.005 * n
        assert abs(row.share - row.est_lines / n) < 1e-12


def test_clusters_cover_every_buyer_and_rank_by_value(spark):
    root = data_root("sf0.001")
    clusters = jobs.customer_value_clusters(spark, root).toPandas()
    buyers = jobs.Marts(spark, root).customer_sales.select("customer_id").distinct().count()
    assert len(clusters) == buyers and clusters["customer_id"].is_unique
    assert set(clusters["cluster"]) <= {1, 2, 3, 4}
    means = clusters.assign(m=clusters["monetary"].astype(float)).groupby("cluster")["m"].mean()
    assert list(means.sort_index()) == sorted(means, reverse=True)
    again = jobs.customer_value_clusters(spark, root).toPandas()
    merged = clusters.merge(again, on="customer_id")
    assert (merged["cluster_x"] == merged["cluster_y"]).all()


def _median_error(forecast, actual):
    joined = forecast.merge(actual, on=["category_name", "year", "month"])
    assert len(joined) == len(actual)
    error = (joined["forecast_sales"].astype(float) - joined["total_sales"].astype(float)).abs()
    return (error / joined["total_sales"].astype(float)).median()
