"""Streaming jobs on small made-up files landed in a scratch folder."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from starmart.sources.schemas import ORDER_DETAILS
from starmart.streaming import ingest, sales

# Made-up order lines for the stream tests.
LINES = [(1, 10, Decimal("2.50"), 4, 0.1), (1, 11, Decimal("1.00"), 1, 0.0), (2, 10, Decimal("2.50"), 4, 0.1)]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, ORDER_DETAILS.schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_rejects_a_bad_file_and_never_repeats(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "staging_order_details")
    rejects, checkpoint = str(tmp_path / "rejects"), str(tmp_path / "cp")

    def run():
        ingest.ingest_files(spark, landing, ORDER_DETAILS, table, rejects, checkpoint).awaitTermination()

    _land(spark, LINES[:2], landing)
    # A made-up file whose quantity is text: rejected whole.
    spark.createDataFrame([(9, 9, Decimal("1.00"), "x", 0.0)], "order_id bigint, product_id bigint, "
                          "unit_price decimal(10,2), quantity string, discount float").coalesce(1).write.mode(
        "append").parquet(landing)
    run()
    run()
    _land(spark, LINES[2:], landing)
    run()
    got = ingest.read_ingested(spark, table, ORDER_DETAILS)
    assert sorted((r.order_id, r.product_id, r.quantity, r.discount) for r in got.collect()) == [
        (1, 10, 4, Decimal("0.100000")),
        (1, 11, 1, Decimal("0.000000")),
        (2, 10, 4, Decimal("0.100000")),
    ]
    assert got.where(F.col("load_date").isNull()).count() == 0
    assert spark.read.parquet(rejects).count() == 1


def test_customer_spend_rounds_each_day_once_over_all_files(spark, tmp_path):
    landing, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "spend"), str(tmp_path / "cp")
    # Made-up headers: customer 5 has two orders on one day and one on the next, customer 6 and 7 one each.
    orders = spark.createDataFrame(
        [(1, 5, dt.date(2024, 1, 2)), (2, 5, dt.date(2024, 1, 2)), (3, 5, dt.date(2024, 1, 3)),
         (4, 6, dt.date(2024, 1, 2)), (5, 7, dt.date(2024, 1, 2)), (6, 8, dt.date(2024, 1, 2)), (7, 5, None)],
        "order_id bigint, customer_id bigint, order_date date",
    )
    names = [(5, "five"), (6, "six"), (7, "seven")]
    customers = spark.createDataFrame(names, "customer_id bigint, company_name string")
    cent = Decimal("0.01")
    files = [
        [(1, 10, cent, 1, 0.6), (4, 10, Decimal("-0.01"), 1, 0.5), (5, 10, None, 1, 0.0)],
        # Order 6 is of an unknown customer and order 7 has no date.
        [(2, 10, cent, 1, 0.6), (3, 10, cent, None, 0.0), (6, 10, cent, 1, 0.0), (7, 10, cent, 1, 0.0)],
        [(4, 10, Decimal("99999999.99"), 2, 0.0)],
    ]
    expected = [
        {5: Decimal("0.00"), 6: Decimal("-0.01"), 7: None},
        {5: Decimal("0.01"), 6: Decimal("-0.01"), 7: None},
        {5: Decimal("0.01"), 6: Decimal("199999999.98"), 7: None},
    ]
    for rows, spends in zip(files, expected, strict=True):
        _land(spark, rows, landing)
        for _ in range(2):  # a restart adds nothing
            stream = sales.line_stream(spark, landing, "2026-01-01 00:00:00")
            sales.stream_customer_spend(stream, orders, customers, table, checkpoint).awaitTermination()
        assert {r.customer_id: r.spend for r in sales.current_spend(spark, table).collect()} == spends
    segments = sales.current_segments(spark, table, customers).orderBy("customer_id").collect()
    assert [tuple(r) for r in segments] == [(5, "five", "Standard"), (6, "six", "VIP"), (7, "seven", "Standard")]


def test_fact_stream_restart_keeps_each_line_once(spark, tmp_path):
    landing, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "fact"), str(tmp_path / "cp")
    # Made-up headers and dimensions for the two orders.
    orders = spark.createDataFrame(
        [(1, 5, 1, dt.date(2024, 1, 2), 1), (2, 5, None, dt.date(2024, 1, 3), 9)],
        "order_id bigint, customer_id bigint, employee_id bigint, order_date date, ship_via bigint",
    )
    customers = spark.createDataFrame([(5,)], "customer_id bigint")
    products = spark.createDataFrame([(10, 1, 1), (11, 1, 1)], "product_id bigint, category_id bigint, supplier_id bigint")
    one = spark.createDataFrame([(1,)], "id bigint")
    context = sales.SalesContext(
        orders, customers, products,
        one.withColumnRenamed("id", "employee_id"), one.withColumnRenamed("id", "category_id"),
        one.withColumnRenamed("id", "shipper_id"), one.withColumnRenamed("id", "supplier_id"),
    )

    def run():
        stream = sales.line_stream(spark, landing, "2026-01-01 00:00:00")
        sales.stream_fact_sales(stream, context, table, checkpoint).awaitTermination()

    _land(spark, LINES[:2], landing)
    run()
    run()
    _land(spark, LINES[2:], landing)
    run()
    fact = spark.read.parquet(table)
    assert fact.count() == 3
    assert fact.select("sales_id").distinct().count() == 3
    second = fact.where("date_id = 20240103").first()
    assert (second.employee_id, second.shipper_id, second.total_amount) == (None, None, Decimal("9.90"))


def test_late_orders_do_not_depend_on_how_files_land(spark, tmp_path):
    from starmart.plans.late_orders import late_aware_daily_sales
    from starmart.sources.readers import read_source
    from starmart.streaming import late_orders

    headers, lines = (read_source(spark, data_root("sf0.001"), n) for n in ("order_headers", "order_details"))
    # An order entered 40 days late and one without a date, made up for the test, are set aside.
    last = headers.agg(F.max("order_id"), F.max("order_date")).first()
    odd = [(last[0] + 1, last[1] - dt.timedelta(days=40)), (last[0] + 2, None)]
    headers = headers.unionByName(spark.createDataFrame(odd, "order_id bigint, order_date date"), allowMissingColumns=True)
    expected = late_aware_daily_sales(headers, lines).collect()
    for files in (1, 6):
        landing, out = str(tmp_path / f"landing{files}"), str(tmp_path / f"out{files}")
        headers.repartition(files).write.parquet(landing)
        stream = late_orders.header_stream(spark, landing, max_files=1)
        late_orders.stream_daily_sales_late_aware(spark, stream, lines, out, f"{out}-checkpoint").awaitTermination()
        assert late_orders.daily_result(spark, out, f"{out}-aside").collect() == expected
        aside = {r.order_id: r.status for r in spark.read.parquet(f"{out}-aside").collect()}
        assert (aside[odd[0][0]], aside[odd[1][0]]) == ("late", "undated")
        assert len(aside) + sum(r.orders for r in expected) == headers.count()
