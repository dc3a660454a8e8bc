"""Calendar keys and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.money import col_of


def date_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date (2019-01-31 gives 20190131)."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(c: Column | str) -> list[Column]:
    """The calendar dimension's columns for a date column.

    ``week_of_year`` is the ISO 8601 week (weeks start on Monday and week 1
    holds the year's first Thursday), and ``year`` is the calendar year.
    """
    d = col_of(c)
    return [
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
    ]
