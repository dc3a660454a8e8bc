"""Batches appended to a built sales mart, and marts queried by name."""

import fixture_tables
import pytest
from pyspark.sql import functions as F

from starmart.plans import marts


@pytest.fixture
def build(spark, tmp_path):
    root = fixture_tables.write(spark, str(tmp_path / "src"))
    build = marts.MartBuild(spark, root, str(tmp_path / "warehouse"))
    build.load_staging()
    return build


def _parts(build):
    """The made-up orders up to 104, and the later ones, each with their lines."""
    orders, lines = build.staged("order_headers"), build.staged("order_details")
    early = F.col("order_id") <= 104
    return (lines.where(early), orders.where(early)), (lines.where(~early), orders.where(~early))


def test_a_batch_continues_the_keys_of_a_built_mart(build):
    base, batch = _parts(build)
    build.write_dimensions(orders=base[1])
    build.write_sales_fact(*base)
    before = {tuple(r) for r in build.fact_sales().collect()}
    assert sorted(r[0] for r in before) == [1, 2, 3, 4]
    assert build.append_sales_batch("2020-04", *batch)
    assert not build.append_sales_batch("2020-04", *batch)
    after = {tuple(r) for r in build.fact_sales().collect()}
    # Order 105 has a line of a discontinued product, which the fact leaves out.
    assert before < after and sorted(r[0] for r in after) == [1, 2, 3, 4, 5, 6]
    assert None not in {r[1] for r in after}


def test_a_build_numbers_its_facts_without_sorting_them(build, monkeypatch):
    written = {}
    replace = marts.replace_table

    def noted(df, path, *args):
        written[path] = df._jdf.queryExecution().optimizedPlan().toString()
        replace(df, path, *args)

    monkeypatch.setattr(marts, "replace_table", noted)
    build.write_dimensions()
    build.write_sales_fact()
    build.write_product_fact()
    build.write_customer_fact()
    build.write_supplier_fact()
    plans = [plan for path, plan in written.items() if "fact" in path.removeprefix(build.warehouse)]
    assert len(plans) == 6 and not any("row_number" in plan for plan in plans)
    for name, key in (("fact_sales", "sales_id"), ("fact_product_sales", "fact_sales_id"), ("fact_customer_sales", "fact_customer_sales_id"), ("fact_supplier_purchases", "purchase_id")):
        keys = sorted(r[0] for r in build.table(name).select(key).collect())
        assert keys and keys == list(range(1, len(keys) + 1))


def test_a_batch_is_numbered_without_sorting_it(build, monkeypatch):
    base, batch = _parts(build)
    build.write_dimensions(orders=base[1])
    build.write_sales_fact(*base)
    plans, order_year = [], marts._with_order_year

    def noted(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return order_year(rows)

    monkeypatch.setattr(marts, "_with_order_year", noted)
    assert build.append_sales_batch("2020-04", *batch)
    assert len(plans) == 1 and "row_number" not in plans[0]


def test_a_load_stopped_before_it_is_published_repeats_no_key(build, monkeypatch):
    base, batch = _parts(build)
    build.write_dimensions()
    build.write_sales_fact(*base)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(marts, "publish_folder", stop)
        build.append_sales_batch("a", *batch)
    assert build.fact_sales().count() == 4
    assert build.append_sales_batch("a", *batch)
    keys = [r[0] for r in build.fact_sales().select("sales_id").collect()]
    assert len(keys) == len(set(keys)) == 6


def test_marts_are_queried_by_name_and_show_new_rows(spark, build):
    marts.build_all_marts(spark, build.root, build.warehouse)
    build.register("wholesale_test")
    rows = {(r.year, r.month): r for r in marts.monthly_mart_amounts(spark, "wholesale_test").collect()}
    assert set(rows) == {(2020, 1), (2020, 2), (2020, 4)}
    february = rows[2020, 2]
    # 625 units at 20.00; the customer mart takes the discount as a rate, the sales mart as money.
    assert [str(v) for v in february[2:]] == ["12500.00", "12500.00", "10000.00", "12499.80"]
    base, _ = _parts(build)
    build.write_sales_fact(*base)
    assert spark.table("wholesale_test.fact_sales").count() == 4
