"""The sales cube's subtotals and distinct customers."""

import re
from itertools import product

from pyspark.sql import functions as F

from starmart.plans.trade_reports import sales_cube


def cube_of(spark):
    # Invented sales: a customer listed in two countries, one listed twice, one not listed, and one without an id.
    days, groups, buyers = (20240105, 20240301, 20250101, None), (1, 2, 3, 9, None), (1, 2, 3, 4, None)
    sales = [(d, g, b, i % 7, i) for i, (d, g, b) in enumerate(product(days, groups, buyers)) if i % 3]
    names, places = [(1, "a"), (2, "a"), (3, "b")], [(1, "X"), (1, "Y"), (2, "X"), (2, "X"), (3, None)]
    fact = spark.createDataFrame(sales, "date_id int, category_id int, customer_id int, quantity_sold int, total_amount int")
    fact = fact.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    found = sales_cube(
        fact,
        spark.createDataFrame(names, "category_id int, category_name string"),
        spark.createDataFrame(places, "customer_id int, country string"),
    )
    return found, sales, names, places


def test_every_subtotal_counts_a_customer_once(spark):
    found, sales, names, places = cube_of(spark)
    expected = {}
    for day, group, buyer, units, amount in sales:
        year, name = day and day // 10000, dict(names).get(group)
        for country in [c for b, c in places if b == buyer] or [None]:
            for flags in product((False, True), repeat=3):
                key = flags + tuple(None if all_ else v for all_, v in zip(flags, (year, name, country), strict=True))
                total = expected.setdefault(key, [0, 0, 0, set()])
                total[0], total[1], total[2] = total[0] + 1, total[1] + units, total[2] + amount
                total[3] |= {buyer} - {None}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected)
    assert {r[:6]: [*r[6:9], r[9]] for r in rows} == {k: [*v[:3], len(v[3])] for k, v in expected.items()}


def test_groupings_do_not_hold_customers(spark):
    found = cube_of(spark)[0]
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\(.*?grouping_id.*?\)", plan)
    assert shuffles and not any("customer_id" in keys.split("hashpartitioning(")[-1] for keys in shuffles)
