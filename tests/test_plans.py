"""Physical plans: no Python in the hot path, no all-pairs joins, pushed-down scans."""

import contextlib
import io

import pytest

from conftest import data_root
from starmart import jobs


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = [
    "top_products",
    "supplier_performance",
    "supplier_product_costs",
    "category_trend_monthly",
    "customer_overview",
    "customer_segments",
    "monthly_category_sales",
    "employee_sales",
    "monthly_growth",
    "category_month_dashboard",
    "customer_360",
    "supplier_scorecard",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_dimension_filter_reaches_the_scan(spark):
    df = jobs.dim_product(spark, data_root("sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(discontinued), Not(EqualTo(discontinued,true))]" in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.top_products(spark, data_root("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,unit_price:decimal(10,2),quantity:int>" in plan
    assert "freight" not in plan and "ship_name" not in plan


def test_fact_windows_are_partitioned(spark):
    """Windows without a partition run only over per-month or per-bucket tables."""
    df = jobs.fact_sales(spark, data_root("sf0.001"))
    plan = plan_of(df)
    assert "row_number()" in plan
    assert "hashpartitioning(__bucket" in plan


def test_growth_report_does_not_read_suppliers(spark):
    assert "suppliers.parquet" not in plan_of(jobs.monthly_growth(spark, data_root("sf0.001")))
