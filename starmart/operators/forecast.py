"""Monthly sales forecast per category.

The model per category is a least-squares linear trend over the month index
times a multiplicative seasonal factor per calendar month.  Monthly sales
carry one-off spikes (a single very large order can multiply a month), so
before fitting, each category's monthly totals are clipped to its median
plus or minus three scaled median absolute deviations, and the seasonal
factor of a calendar month is the median ratio of clipped value to trend.

Everything is grouped sums and exact medians over the monthly totals, a
table bounded by categories times months; fact rows are only read to build
those totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

MAD_SCALE = 1.4826  # makes the median absolute deviation estimate a normal sigma
CLIP = 3.0


def _clipped(data: DataFrame, width: float) -> DataFrame:
    centre = data.groupBy("category_name").agg(F.median("y").alias("centre"))
    spread = (
        data.join(centre, "category_name")
        .groupBy("category_name", "centre")
        .agg((F.median(F.abs(F.col("y") - F.col("centre"))) * MAD_SCALE).alias("spread"))
    )
    low = F.greatest(F.col("centre") - width * F.col("spread"), F.lit(0.0))
    high = F.col("centre") + width * F.col("spread")
    return data.join(spread, "category_name").withColumn("y", F.least(F.greatest("y", low), high))


def forecast_by_category(monthly: DataFrame, horizon: int = 3, clip: float | None = CLIP) -> DataFrame:
    """Forecast ``horizon`` months after each category's last month.

    ``monthly`` has category_name, year, month, total_sales.  Returns
    category_name, year, month, forecast_sales (decimal(28,2), never below 0).
    ``clip`` is the width of the band in scaled deviations; None fits the
    totals as they are.
    """
    data = monthly.select(
        "category_name",
        "month",
        (F.col("year") * 12 + F.col("month") - 1).cast("int").alias("t"),
        F.col("total_sales").cast("double").alias("y"),
    ).where(F.col("y").isNotNull())
    data = materialize(data if clip is None else _clipped(data, clip))
    fit = data.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sxy"),
        F.sum(F.col("t") * F.col("t")).alias("sxx"),
        F.max("t").alias("last_t"),
    )
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(
        denominator != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator
    ).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = (
        data.join(fit.select("category_name", "intercept", "slope"), "category_name")
        .withColumn("trend", trend)
        .where(F.col("trend") > 0)
        .groupBy("category_name", "month")
        .agg(F.median(F.col("y") / F.col("trend")).alias("season"))
    )
    ahead = fit.select(
        "category_name",
        "intercept",
        "slope",
        F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"),
    ).withColumns(
        {
            "year": F.call_function("div", F.col("t"), F.lit(12)).cast("int"),
            "month": (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int"),
        }
    )
    value = F.greatest(trend * F.coalesce(F.col("season"), F.lit(1.0)), F.lit(0.0))
    predicted = ahead.join(seasonal, ["category_name", "month"], "left").select(
        "category_name",
        "year",
        "month",
        F.round(value, 2).cast("decimal(28,2)").alias("forecast_sales"),
    )
    return predicted.orderBy("category_name", "year", "month")
