"""Group visitors' events into sessions, and tell which events come too late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.running import before_in_group, max_before

GAP, LATE = "30 minutes", "24 hours"


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def judge_events(events: DataFrame, newest: Column | None = None, late: str = LATE) -> DataFrame:
    """``events`` with a ``status``: kept, late or incomplete (without a time or visitor).

    An event is late if it lies more than ``late`` before the newest time of
    all events with a smaller id; ``newest`` is that of earlier data.
    """
    times = events.groupBy(F.col("event_id").alias("id")).agg(F.max("ts").alias("time"))
    before = max_before(times, "id", "time", "newest_before", newest).select("id", "newest_before")
    status = (
        F.when(F.isnull("ts") | F.isnull("user_id"), "incomplete")
        .when(F.col("ts") < F.col("newest_before") - _interval(late), "late")
        .otherwise("kept")
    )
    return events.join(before, F.col("event_id") == F.col("id")).withColumn("status", status).drop("id", "newest_before")


def with_session(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Distinct events (user_id, ts, event_id, purchase) with the start of their session, ``started_at``.

    A session goes on while no event comes more than ``gap`` after the one
    before.  A visitor with very many events is handled by many tasks.
    """
    order = ["ts", "event_id", "purchase"]
    rows = before_in_group(events.select("user_id", *order).distinct(), "user_id", order, lasts={"previous": "ts"})
    starts = F.when(F.isnull("previous") | (F.col("ts") > F.col("previous") + _interval(gap)), F.col("ts"))
    rows = before_in_group(rows.withColumn("start", starts), "user_id", order, lasts={"earlier": "start"})
    return rows.select("user_id", *order, F.coalesce("start", "earlier").alias("started_at"))


def summarise(rows: DataFrame) -> DataFrame:
    """One row per session: its first and last time, and how many events and purchases it has by id."""
    return rows.groupBy("user_id", "started_at").agg(
        F.max("ts").alias("ended_at"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("purchase"), F.col("event_id"))).alias("purchases"),
    )


def purchases_marked(events: DataFrame) -> DataFrame:
    return events.withColumn("purchase", F.coalesce(F.col("event_type") == "purchase", F.lit(False)))


# Reference SQL (DuckDB) over the source tables.

VISITOR_SESSIONS_SQL = """
WITH ids AS (SELECT event_id, MAX(ts) AS ts FROM events GROUP BY event_id),
b AS (SELECT event_id, MAX(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM ids),
k AS (SELECT e.* FROM events e JOIN b ON b.event_id = e.event_id
      WHERE e.user_id IS NOT NULL AND e.ts IS NOT NULL AND (b.newest IS NULL OR e.ts >= b.newest - INTERVAL 24 HOUR)),
s AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE AS goes_on FROM k),
n AS (SELECT *, COUNT(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM s)
SELECT user_id, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, number
"""
