"""The exact ratio helper against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starmart.functions.money import exact_ratio, to_money


def expected(a, b, digits):
    if a is None or b is None or b == 0:
        return None
    quantum = Decimal(1).scaleb(-digits)
    return (Decimal(a) / Decimal(b)).quantize(quantum, rounding=ROUND_HALF_UP) if digits else (
        Decimal(a) / Decimal(b)
    ).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def test_exact_ratio_matches_decimal_half_up(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(500):
        a = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        b = Decimal(rng.choice([rng.randint(-10**6, 10**6), rng.randint(1, 300), 0])).scaleb(-2)
        pairs.append((a, b))
    # Exact halves and NULLs.
    pairs += [(Decimal("2.01"), Decimal("2.00")), (Decimal("-0.05"), Decimal("0.10")), (None, Decimal("1.00"))]
    df = spark.createDataFrame(pairs, "a decimal(28,2), b decimal(28,2)")
    got = df.select(
        "a", "b", exact_ratio("a", "b", 6).alias("r6"), exact_ratio("a", "b", 2).alias("r2")
    ).collect()
    for row in got:
        assert row.r6 == expected(row.a, row.b, 6), row
        assert row.r2 == expected(row.a, row.b, 2), row


def test_to_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("8.585"),), (Decimal("-8.585"),), (Decimal("0.004999"),)], "x decimal(20,6)"
    )
    assert [r[0] for r in df.select(to_money(F.col("x"))).collect()] == [
        Decimal("8.59"),
        Decimal("-8.59"),
        Decimal("0.00"),
    ]
