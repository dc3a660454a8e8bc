"""Hand-computed results on the small made-up fixture."""

from decimal import Decimal

import pytest

import fixture_tables
from starmart import jobs

D = Decimal


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return fixture_tables.write(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def total(df, column):
    return sum((r[column] for r in df.collect() if r[column] is not None), D(0))


def test_supplier_facts(spark, root):
    snapshot = {r.supplier_id: r for r in jobs.fact_supplier_snapshot(spark, root).collect()}
    assert snapshot[1].total_purchase_amount == D("22510.11") and snapshot[1].number_of_products == 2
    assert snapshot[2].total_purchase_amount == D("5000.00") and snapshot[2].number_of_products == 2
    daily = jobs.fact_supplier_purchases(spark, root)
    assert daily.count() == 5 and total(daily, "total_purchase_amount") == D("27510.11")


def test_product_facts_keep_or_drop_discontinued(spark, root):
    active = jobs.fact_product_sales(spark, root)
    everything = jobs.fact_product_sales_all(spark, root)
    assert active.count() == 6 and total(active, "total_sales") == D("23510.11")
    assert everything.count() == 7 and total(everything, "total_sales") == D("27510.11")
    orphans = jobs.foreign_key_violations(spark, root).where(
        "reference = 'fact_product_sales_all.product_id'"
    )
    assert rows(orphans) == [("fact_product_sales_all.product_id", 4, 1)]


def test_customer_fact_rounds_half_cents_up(spark, root):
    fact = jobs.fact_customer_sales(spark, root)
    assert fact.count() == 5 and total(fact, "total_amount") == D("25008.60")
    oak = fact.where("customer_id = 4").first()
    assert oak.total_amount == D("8.59")
    ash = fact.where("customer_id = 1 and date_id = 20200110").first()
    assert ash.number_of_transactions == 2


def test_sales_fact_subtracts_discount_as_money(spark, root):
    fact = jobs.fact_sales(spark, root)
    assert fact.count() == 6 and total(fact, "total_amount") == D("23509.76")
    big = fact.where("quantity_sold = 625").first()
    assert big.total_amount == D("12499.80")
    small = fact.where("unit_price = 10.10").first()
    assert (small.discount, small.total_amount, small.tax_amount) == (D("0.15"), D("9.95"), D("1.00"))
    unknown_staff = fact.where("unit_price = 0.01").first()
    assert unknown_staff.employee_id is None and unknown_staff.shipper_id is None


def test_supplier_reports(spark, root):
    assert rows(jobs.supplier_performance_rounded(spark, root)) == [
        ("Alder Co", 4, D("22510.11"), D("1.25")),
        ("Birch Co", 1, D("5000.00"), D("2.00")),
    ]
    costs = {(r[0], r[1]): r for r in rows(jobs.supplier_product_costs(spark, root))}
    assert costs[("Alder Co", "Tea")][2:] == (D("6.703333"), 502, D("5010.11"))
    top = rows(jobs.supplier_top_products(spark, root))
    assert top[:3] == [
        ("Alder Co", "Rice", D("17500.00")),
        ("Alder Co", "Tea", D("5010.11")),
        ("Birch Co", "Malt", D("4000.00")),
    ]


def test_product_reports(spark, root):
    assert rows(jobs.top_products(spark, root)) == [
        ("Rice", 875, D("17500.00")),
        ("Tea", 702, D("6010.11")),
    ]
    assert rows(jobs.low_stock_products(spark, root)) == [(1, "Tea", 9)]
    assert jobs.category_trend_monthly(spark, root).count() == 4
    daily = rows(jobs.category_trend_daily(spark, root))
    assert len(daily) == 5
    assert sum(1 for r in daily if r[0] == "Drinks" and r[2] == 1) == 2
    values = [r.inventory_value for r in jobs.inventory_valuation(spark, root).collect()]
    assert values == [None, D("200.00"), D("90.00")]


def test_customer_reports(spark, root):
    assert rows(jobs.customers_by_region(spark, root)) == [
        ("North", 3, D("20000.01")),
        (None, 2, D("5008.59")),
    ]
    assert rows(jobs.customer_segments(spark, root)) == [
        (1, "Ash Ltd", "VIP"),
        (2, "Elm Ltd", "Premium"),
        (3, "Fir Ltd", "Premium"),
        (4, "Oak Ltd", "Standard"),
    ]


def test_sales_reports(spark, root):
    assert rows(jobs.employee_sales(spark, root)) == [("Kim", "Lane", 5, D("23509.75"))]
    assert rows(jobs.monthly_growth(spark, root)) == [
        (2020, 1, D("10000.01"), None, None),
        (2020, 2, D("12499.80"), D("10000.01"), D("0.249979")),
        (2020, 4, D("1009.95"), D("12499.80"), D("-0.919203")),
    ]
    assert [r.growth_rate for r in jobs.monthly_growth_rounded(spark, root).collect()] == [
        None,
        D("0.25"),
        D("-0.92"),
    ]
    calendar = rows(jobs.monthly_growth_calendar(spark, root))
    assert [r[:3] for r in calendar] == [
        (2020, 1, D("10000.01")),
        (2020, 2, D("12499.80")),
        (2020, 3, D("0.00")),
        (2020, 4, D("1009.95")),
    ]
    assert calendar[3][4] is None


def test_customer_360_covers_every_customer(spark, root):
    by_id = {r.customer_id: r for r in jobs.customer_360(spark, root).collect()}
    assert set(by_id) == {1, 2, 3, 4, 5}
    assert by_id[5].orders == 0 and by_id[5].customer_segment is None and by_id[5].sales_lines == 0
    assert by_id[1].orders == 3 and by_id[1].customer_segment == "VIP"


def test_checked_write_refuses_discontinued_orphans(spark, root, tmp_path):
    from starmart.operators.rules import Reference
    from starmart.operators.tables import ReferenceViolation, read_table, write_checked

    m = jobs.Marts(spark, root)
    everything = jobs.fact_product_sales_all(spark, root)
    path = str(tmp_path / "fact")
    ref = Reference("fact.product_id", everything, "product_id", m.dim_product, "product_id")
    with pytest.raises(ReferenceViolation):
        write_checked(everything, path, [ref])
    assert read_table(spark, path) is None
    active = jobs.fact_product_sales(spark, root)
    write_checked(active, path, [Reference("fact.product_id", active, "product_id", m.dim_product, "product_id")])
    assert spark.read.parquet(path).count() == 6
