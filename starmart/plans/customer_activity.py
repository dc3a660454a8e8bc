"""How many different customers buy in a period, from daily summaries that can be combined.

A summary is a sketch of the day's buyers: small whatever their number, exact
for a few hundred, and within about one percent beyond.  Combining sketches
counts a customer who bought on several days once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # 2**14 registers


def daily_buyers(customer_days: DataFrame) -> DataFrame:
    """One sketch (``buyers``) per ``date_id`` of the customer sales fact, with its ``day``."""
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    return customer_days.groupBy(day.alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers"))


def buyers_by_period(summaries: DataFrame, periods: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Per day from the first summary to the last, the estimated buyers of the last 7, 30 and 90 days.

    Sketches of 1, 2, 4 ... days are built from each other; two of them, which
    may overlap, cover any period.  There is one row per day of the calendar.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(summaries, "day", "left")
    order = Window.orderBy("day")

    def joined(sketch: str, back: int):
        earlier = F.lag(sketch, back).over(order)
        return F.coalesce(F.hll_union(sketch, earlier), F.col(sketch), earlier)

    widths, table = [1], days.withColumnRenamed("buyers", "days1")
    while 2 * widths[-1] <= max(periods):
        table = table.withColumn(f"days{2 * widths[-1]}", joined(f"days{widths[-1]}", widths[-1]))
        widths.append(2 * widths[-1])
    result = [F.col("day")]
    for period in periods:
        width = max(w for w in widths if w <= period)
        count = F.hll_sketch_estimate(joined(f"days{width}", period - width))
        result.append(F.coalesce(count, F.lit(0)).cast("double").alias(f"buyers_{period}d"))
    return table.select(*result)
