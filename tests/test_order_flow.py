"""Prices, stock, backlog, buyers, versions and duplicates on small made-up tables, worked out by hand or brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from conftest import data_root
from oracle import run_sql
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import history, matching
from starmart.operators.running import before_in_group
from starmart.operators.tables import KeyViolation
from starmart.plans import order_flow
from starmart.plans.mart_differences import mart_differences

DAY = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_values_before_a_row_are_carried_through_a_large_group(spark):
    rng = random.Random(4)
    # Made up: group 5 has most rows, few of them with a value; some have no day.
    rows = [(rng.choice([1, 5, 5, 5, 5, 5, 9]), day(rng.choice([None, *range(40)])), k, rng.choice([None, None, None, k]) if k % 3 else None) for k in range(900)]
    table = spark.createDataFrame(rows, "g int, day date, id int, v int").repartition(5)
    found = {r.id: r for r in before_in_group(table, "g", ["day", "id"], sums={"total": "id"}, lasts={"last": "v"}).collect()}
    so_far = {}
    for g, d, k, v in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or DAY, r[2])):
        total, last = so_far.get(g, (0, None))
        assert (found[k].total, found[k]["last"]) == (total, last)
        so_far[g] = (total + k, last if v is None else v)
    assert len(found) == 900


ORDERS = "order_id bigint, order_date date, required_date date, shipped_date date, ship_via bigint"


def test_price_of_the_order_before(spark):
    orders = spark.createDataFrame([(1, day(0)), (2, day(0)), (3, day(5)), (4, None), (5, day(9))], "order_id bigint, order_date date")
    price = lambda x: None if x is None else Decimal(x)
    lines = [(1, 7, "2.00"), (1, 7, "3.00"), (2, 7, None), (3, 7, "2.50"), (3, 7, "2.50"), (4, 7, "9.00"), (5, 7, None), (5, 8, "1.00"), (6, 7, "1.00")]
    table = spark.createDataFrame([(o, p, price(x)) for o, p, x in lines], "order_id bigint, product_id bigint, unit_price decimal(10,2)")
    found = sorted((r.order_id, r.product_id, str(r.previous_price), r.previous_date, str(r.price_change)) for r in order_flow.line_price_changes(table, orders).collect())
    assert found == [
        (1, 7, "None", None, "None"), (1, 7, "None", None, "None"),
        (2, 7, "3.00", day(0), "None"),
        (3, 7, "3.00", day(0), "-0.50"), (3, 7, "3.00", day(0), "-0.50"),
        (5, 7, "2.50", day(5), "None"), (5, 8, "None", None, "None"),
    ]


def test_stock_goes_to_the_first_required(spark):
    orders = [(1, day(0), day(9), None, 1), (2, day(0), day(3), None, 1), (3, day(0), None, None, 1), (4, day(0), day(1), day(2), 1), (5, day(0), day(3), None, 1)]
    lines = [(1, 7, 4), (2, 7, 3), (2, 7, 3), (3, 7, 1), (4, 7, 99), (5, 7, 2), (1, 8, 2), (1, 9, 5), (2, 9, -1), (2, 9, None), (8, 7, 1)]
    products = spark.createDataFrame([(7, 10), (8, None), (9, 40_000)], "product_id bigint, units_in_stock int")
    found = order_flow.allocate_stock(spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int"), spark.createDataFrame(orders, ORDERS), products)
    assert {(r.order_id, r.product_id): (r.units_ordered, r.units_allocated) for r in found.collect()} == {
        (2, 7): (6, 6), (5, 7): (2, 2), (1, 7): (4, 2), (3, 7): (1, 0), (1, 8): (2, 0), (1, 9): (5, 5)
    }


def test_backlog_counts_open_and_overdue_orders(spark):
    # Shipped late, shipped the same day, shipped before it was placed, never shipped, by an unknown shipper, undated.
    orders = [(1, day(0), day(1), day(3), 1), (2, day(0), None, day(0), 1), (3, day(2), day(0), day(1), 1), (4, day(1), day(0), None, 1), (5, day(4), day(9), None, 77), (6, None, day(1), None, 1)]
    found = order_flow.open_orders_daily(spark.createDataFrame(orders, ORDERS), spark.createDataFrame([(1,)], "shipper_id bigint"))
    assert sorted((r.day, r.shipper_id or 0, r.open_orders, r.overdue_orders) for r in found.collect()) == [
        (day(0), 1, 1, 0), (day(1), 1, 2, 1), (day(2), 1, 2, 2), (day(3), 1, 1, 1), (day(4), 0, 1, 0), (day(4), 1, 1, 1)
    ]


def test_buyers_of_any_period_are_within_five_percent(spark, tmp_path):
    from starmart.plans import customer_activity

    # Made up: up to 3,000 buyers a day, days without sales, and a first week with few.
    rng = random.Random(9)
    days = {n: {rng.randrange(40 if n < 8 else 60_000) for _ in range(20 if n < 8 else 3000)} for n in [*range(8), *range(12, 60)]}
    rows = [(int(day(n).strftime("%Y%m%d")), c) for n, own in days.items() for c in own]
    summaries = customer_activity.daily_buyers(spark.createDataFrame(rows, "date_id int, customer_id bigint"))
    summaries.write.parquet(str(tmp_path / "daily"))
    found = customer_activity.buyers_by_period(spark.read.parquet(str(tmp_path / "daily")), (1, 7, 30)).collect()
    assert [r.day for r in found] == [day(n) for n in range(60)]
    for n, row in enumerate(found):
        for k, period in enumerate((1, 7, 30), 1):
            exact = len(set().union(*(days.get(m, set()) for m in range(n - period + 1, n + 1))))
            assert row[k] == exact if exact <= 50 else abs(row[k] - exact) <= 0.05 * exact


def test_buyers_match_the_exact_count_of_the_fact(spark):
    from starmart.operators.facts import FACT_CUSTOMER_SALES_SQL

    _, exact = run_sql(data_root("sf0.001"), f"""
        WITH f AS (SELECT DISTINCT customer_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM ({FACT_CUSTOMER_SALES_SQL})),
        days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM f)
        SELECT day, COUNT(DISTINCT customer_id) FILTER (day - d < 7), COUNT(DISTINCT customer_id) FILTER (day - d < 30), COUNT(DISTINCT customer_id)
        FROM days LEFT JOIN f ON d <= day AND day - d < 90 GROUP BY day""")
    exact = {row[0]: row[1:] for row in exact}
    found = jobs.active_buyers_by_period(spark, data_root("sf0.001")).collect()
    assert len(found) == len(exact)
    for r in found:
        assert all(a == b if b <= 50 else abs(a - b) <= 0.05 * b for a, b in zip(r[1:], exact[r.day], strict=True))


def test_versions_are_added_once_and_spend_goes_to_the_valid_one(spark, tmp_path):
    path, schema = str(tmp_path / "versions"), "customer_id bigint, region string, country string"
    first, second = [(1, None, "A"), (2, "x", "A")], [(1, None, "B"), (3, None, None)]
    for rows, start in ((first, "2024-01-01"), (second, "2024-02-01"), (second, "2024-03-01")):
        extract = spark.createDataFrame(rows, schema)
        assert history.load_extract(extract, path, "customer_id", start)
        assert not history.load_extract(extract, path, "customer_id", start)
    with pytest.raises(KeyViolation):
        history.load_extract(spark.createDataFrame([*second, second[0]], schema), path, "customer_id", "2024-04-01")
    with pytest.raises(ValueError, match="comes after"):
        history.load_extract(extract, path, "customer_id", "2024-02-15")
    sales = [(20230101, 1, "1.00"), (20240131, 1, "2.00"), (20240201, 1, "4.00"), (20250101, 1, None), (20230101, 3, "8.00")]
    fact = spark.createDataFrame([(d, c, a and Decimal(a)) for d, c, a in sales], "date_id int, customer_id bigint, total_amount decimal(10,2)")
    found = history.spend_by_version(history.read_history(extract, path), fact).collect()
    assert sorted((r.customer_id, str(r.valid_from), str(r.valid_to), r.country or "", r.sales_days, str(r.net_spent)) for r in found) == [
        (1, "2024-01-01", "2024-01-31", "A", 2, "3.00"),
        (1, "2024-02-01", "None", "B", 2, "4.00"),
        (2, "2024-01-01", "None", "A", 0, "None"),
        (3, "2024-02-01", "None", "", 1, "8.00"),
    ]


def test_nearly_equal_names_in_one_city_are_grouped(spark):
    # Made-up companies; the last ones lack a city or are elsewhere.
    names = ["Ash Ltd", "ASH LTD", "Ash Lt", "Ash L", "Birch", "Bitch", "Bichr", "Ålder", "Alder", "x", "", "Elm", "Elm"]
    rows = [(k, n, "Ulm ", "DE") for k, n in enumerate(names)] + [(90, "Ash Ltd", None, "DE"), (91, "Ash Ltd", "Bonn", "DE"), (92, "Elm", "ULM", "de")]
    table = spark.createDataFrame([*rows, *((k, "Common Name", "Ulm", "DE") for k in range(200, 1200))], "id bigint, company_name string, city string, country string")
    found = {}
    for r in matching.duplicate_companies(table, "id").collect():
        found.setdefault((r.group_id, r.group_size), set()).add(r.id)
    assert found == {(0, 4): {0, 1, 2, 3}, (4, 2): {4, 5}, (7, 2): {7, 8}, (9, 2): {9, 10}, (11, 3): {11, 12, 92}, (200, 1000): set(range(200, 1200))}


def test_differences_between_marts_add_up(spark):
    # One line each: in all marts, of an unknown product, of an inactive one, of an unknown customer, without discount.
    one = Decimal("10.00")
    lines = [(1, 1, one, 1, Decimal("0.1")), (1, 9, one, 2, Decimal("0")), (1, 2, one, 4, Decimal("0")), (2, 1, one, 8, Decimal("0")), (1, 1, one, 16, None), (1, 1, None, 1, None)]
    table = spark.createDataFrame(lines, "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int, discount decimal(7,6)")
    orders = spark.createDataFrame([(1, 5, day(0)), (2, 6, day(9))], "order_id bigint, customer_id bigint, order_date date")
    products = spark.createDataFrame([(1, False), (2, None)], "product_id bigint, discontinued boolean")
    customers = spark.createDataFrame([(5,)], "customer_id bigint")
    values = {"supplier": 290, "product": 250, "customer": 69, "sales": "9.90"}
    facts = {m: spark.createDataFrame([(day(3), Decimal(v))], "day date, amount decimal(28,2)") for m, v in values.items()}
    found = {r.mart: [float(v) for v in r[2:]] for r in mart_differences(table, orders, products, customers, facts).collect()}
    assert found == {
        "supplier": [310, 20, 0, 0, 0, 0, 290],
        "product": [310, 20, 40, 0, 0, 0, 250],
        "customer": [310, 0, 0, 80, 160, 1, 69],
        "sales": [310, 20, 40, 80, 160, 0.1, 9.9],
    }
