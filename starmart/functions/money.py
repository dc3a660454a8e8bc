"""Exact decimal arithmetic for money, rates and averages.

All amounts stay decimal from the source to the report.  Rounding is always
half up (away from zero at the half), which is what ``round`` does on Spark
decimals.  Averages and ratios are computed by integer division on exact
scaled values, so the result is the exact quotient rounded once; a decimal
division would first round at an intermediate scale and could round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round half up to ``scale`` places and store as ``decimal(precision, scale)``."""
    return F.round(col_of(c), scale).cast(f"decimal({precision},{scale})")


def money_sum(c: Column | str, precision: int = 28) -> Column:
    """Exact sum of a money column, kept at its two places."""
    return F.sum(col_of(c)).cast(f"decimal({precision},2)")


def exact_ratio(
    numerator: Column | str,
    denominator: Column | str,
    digits: int,
    scale: int = 2,
    precision: int = 28,
) -> Column:
    """``numerator / denominator`` rounded once, half up, to ``digits`` places.

    Both operands must have at most ``scale`` decimal places.  They are scaled
    to exact integers ``a`` and ``b`` and the result is
    ``sign(a*b) * floor((2*|a|*10^digits + |b|) / (2*|b|)) / 10^digits``,
    computed with integral division.  A NULL operand or a zero denominator
    gives NULL.
    """
    factor = 10**scale
    a = (col_of(numerator) * F.lit(factor)).cast("decimal(38,0)")
    b = (col_of(denominator) * F.lit(factor)).cast("decimal(38,0)")
    top = F.lit(2) * F.abs(a) * F.lit(10**digits) + F.abs(b)
    bottom = F.lit(2) * F.abs(b)
    magnitude = F.call_function(
        "div", top.cast("decimal(38,0)"), bottom.cast("decimal(38,0)")
    ).cast("decimal(20,0)")
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-digits)) if digits else F.lit(Decimal(1))
    value = (signed * unit).cast(f"decimal({precision},{digits})")
    return F.when((b != 0) & a.isNotNull(), value)


def duck_ratio(numerator: str, denominator: str, digits: int, scale: int = 2, precision: int = 28) -> str:
    """DuckDB SQL text computing the same rounded quotient as :func:`exact_ratio`."""
    factor = 10**scale
    a = f"CAST(({numerator}) * {factor} AS HUGEINT)"
    b = f"CAST(({denominator}) * {factor} AS HUGEINT)"
    mag = f"((2 * abs({a}) * {10**digits} + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{mag} ELSE {mag} END)"
    unit = f"CAST(1 AS DECIMAL(38,{digits})) / {10**digits}" if digits else "1"
    return (
        f"(CASE WHEN {b} <> 0 AND {a} IS NOT NULL THEN "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(38,{digits})) "
        f"AS DECIMAL({precision},{digits})) END)"
    )
