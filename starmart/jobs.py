"""Runnable jobs: each reads the source extracts from a folder and returns a result.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet file per
source table (``order_details.parquet`` and so on), and returns a lazy
DataFrame; nothing runs until the caller acts on it.  Jobs stamp staged rows
with a fixed, reproducible load time and date the supplier snapshot with a
fixed run date unless told otherwise, so that re-running a job gives the same
rows; pass ``loaded_at`` / ``as_of`` to stamp a real run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.plans import customer_reports as cr
from starmart.plans import order_flow
from starmart.plans import product_reports as pr
from starmart.plans import sales_reports as sr
from starmart.plans import supplier_reports as spr
from starmart.plans import trade_reports as tr
from starmart.sources import staging
from starmart.sources.readers import read_source

LOADED_AT = "2026-01-01 00:00:00"
AS_OF = "2026-01-01"


class Marts:
    """Lazily staged sources, dimensions and unkeyed facts of one source folder."""

    def __init__(self, spark: SparkSession, root: str, loaded_at=LOADED_AT, as_of=AS_OF):
        self.spark = spark
        self.root = root
        self.loaded_at = loaded_at
        self.as_of = as_of

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    # staging
    @cached_property
    def suppliers(self) -> DataFrame:
        return staging.stage_suppliers(self.source("suppliers"), self.loaded_at)

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.source("products"), self.loaded_at)

    @cached_property
    def lines(self) -> DataFrame:
        return staging.stage_order_details(self.source("order_details"), self.loaded_at)

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.source("order_headers"), self.loaded_at)

    @cached_property
    def categories(self) -> DataFrame:
        return staging.stage_categories(self.source("categories"), self.loaded_at)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.source("customers"), self.loaded_at)

    @cached_property
    def employees(self) -> DataFrame:
        return self.source("employees")

    @cached_property
    def shippers(self) -> DataFrame:
        return self.source("shippers")

    # dimensions
    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.products)

    # unkeyed facts
    @cached_property
    def supplier_snapshot(self) -> DataFrame:
        return facts.fact_supplier_snapshot(self.lines, self.products, self.as_of, keyed=False)

    @cached_property
    def supplier_purchases(self) -> DataFrame:
        return facts.fact_supplier_purchases(self.lines, self.orders, self.products, keyed=False)

    @cached_property
    def product_sales(self) -> DataFrame:
        return facts.fact_product_sales(self.lines, self.orders, self.dim_product, keyed=False)

    @cached_property
    def customer_sales(self) -> DataFrame:
        return facts.fact_customer_sales(self.lines, self.orders, self.customers, keyed=False, wide=True)

    def sales(self, rate_discount: bool = False, keyed: bool = False, supplier_keys: bool = False) -> DataFrame:
        """The sales fact; only the keyed one, or one that asks for them, reads suppliers."""
        return facts.fact_sales(
            self.lines,
            self.orders,
            self.customers,
            self.dim_product,
            self.employees,
            self.categories,
            self.shippers,
            self.suppliers if keyed or supplier_keys else None,
            rate_discount=rate_discount,
            keyed=keyed,
        )


# Staging


def stage_suppliers(spark, root, loaded_at=LOADED_AT):
    """Typed copy of the supplier extract plus a load timestamp."""
    return Marts(spark, root, loaded_at).suppliers


def stage_products(spark, root, loaded_at=LOADED_AT):
    """Typed copy of the product extract plus a load timestamp."""
    return Marts(spark, root, loaded_at).products


def stage_order_details(spark, root, loaded_at=LOADED_AT):
    """Typed copy of the order lines, repeats kept, discount as an exact rate."""
    return Marts(spark, root, loaded_at).lines


def stage_orders(spark, root, loaded_at=LOADED_AT):
    """Typed copy of the order headers plus a load timestamp."""
    return Marts(spark, root, loaded_at).orders


def stage_categories(spark, root, loaded_at=LOADED_AT):
    """Typed copy of the category extract plus a load timestamp."""
    return Marts(spark, root, loaded_at).categories


def stage_customers(spark, root, loaded_at=LOADED_AT):
    """Typed copy of the customer extract plus a load timestamp."""
    return Marts(spark, root, loaded_at).customers


# Dimensions


def dim_supplier(spark, root):
    """Supplier dimension: the staged supplier columns under the supplier key."""
    return dims.dim_supplier(Marts(spark, root).suppliers)


def dim_product(spark, root):
    """Product dimension: active products only, stock narrowed to smallint."""
    return Marts(spark, root).dim_product


def dim_category(spark, root):
    """Category dimension: id, name and description."""
    return dims.dim_category(Marts(spark, root).categories)


def dim_customer(spark, root):
    """Customer dimension: the staged customer columns under the customer key."""
    return dims.dim_customer(Marts(spark, root).customers)


def dim_date(spark, root):
    """Calendar: one row per day from the first to the last order date."""
    return dims.dim_date(Marts(spark, root).orders)


def dim_employee(spark, root):
    """Employee dimension: id, first and last name."""
    return dims.dim_employee(Marts(spark, root).employees)


def dim_shipper(spark, root):
    """Shipper dimension: the shipper id."""
    return dims.dim_shipper(Marts(spark, root).shippers)


# Facts (keyed)


def fact_supplier_snapshot(spark, root, as_of=AS_OF):
    """Per supplier: line value and distinct products, dated with the run date."""
    m = Marts(spark, root, as_of=as_of)
    return facts.fact_supplier_snapshot(m.lines, m.products, as_of)


def fact_supplier_purchases(spark, root):
    """Per supplier and order date: line value and distinct products."""
    m = Marts(spark, root)
    return facts.fact_supplier_purchases(m.lines, m.orders, m.products)


def supplier_purchase_orphans(spark, root):
    """Daily supplier fact rows whose supplier id matches no supplier."""
    m = Marts(spark, root)
    return facts.supplier_orphans(m.supplier_purchases, m.suppliers)


def fact_product_sales(spark, root):
    """One row per order line of an active product on a known day."""
    m = Marts(spark, root)
    return facts.fact_product_sales(m.lines, m.orders, m.dim_product)


def fact_product_sales_all(spark, root):
    """As fact_product_sales, keeping lines of discontinued products."""
    m = Marts(spark, root)
    return facts.fact_product_sales(m.lines, m.orders, m.products)


def fact_customer_sales(spark, root):
    """Per day and customer: net amount after a rate discount, quantity and orders."""
    m = Marts(spark, root)
    return facts.fact_customer_sales(m.lines, m.orders, m.customers)


def fact_sales(spark, root):
    """One row per line with seven dimension keys; the discount is an amount of money."""
    return Marts(spark, root).sales(keyed=True)


def fact_sales_rate_discount(spark, root):
    """The sales fact with the discount applied as a rate (net revenue)."""
    return Marts(spark, root).sales(rate_discount=True, keyed=True)


def generated_columns(spark, root):
    """Order lines with the sales fact's stored total computed from their own values."""
    return facts.generated_total(Marts(spark, root).source("order_details"))


# Supplier mart reports


def supplier_performance(spark, root):
    """Per supplier name over the snapshot fact: rows, value, mean products (six places)."""
    m = Marts(spark, root)
    return spr.supplier_performance(m.supplier_snapshot, m.suppliers)


def supplier_performance_rounded(spark, root):
    """Per supplier name over the daily fact: rows, value, mean products (two places)."""
    m = Marts(spark, root)
    return spr.supplier_performance(m.supplier_purchases, m.suppliers, digits=2)


def supplier_monthly_spend(spark, root):
    """Spend per supplier name and month of the purchase date."""
    m = Marts(spark, root)
    return spr.supplier_monthly_spend(m.supplier_purchases, m.suppliers)


def supplier_product_costs(spark, root):
    """Per supplier and product name: mean line price (six places), quantity, spend."""
    m = Marts(spark, root)
    return spr.supplier_product_costs(m.lines, m.products, m.suppliers)


def supplier_product_costs_rounded(spark, root):
    """Supplier product costs with the mean line price to two places."""
    m = Marts(spark, root)
    return spr.supplier_product_costs(m.lines, m.products, m.suppliers, digits=2)


def supplier_transactions(spark, root):
    """Per supplier name: supplier-day rows and total spent."""
    m = Marts(spark, root)
    return spr.supplier_transactions(m.supplier_purchases, m.suppliers)


def supplier_top_products(spark, root):
    """First five (supplier, product) rows by supplier name, then spend; one global limit."""
    m = Marts(spark, root)
    return spr.supplier_top_products(m.lines, m.products, m.suppliers)


def top_products_per_supplier(spark, root):
    """The five highest-spend products of every supplier name."""
    m = Marts(spark, root)
    return spr.top_products_per_supplier(m.lines, m.products, m.suppliers)


# Product mart reports


def top_products(spark, root):
    """The five product names with the highest revenue."""
    m = Marts(spark, root)
    return pr.top_products(m.product_sales, m.dim_product)


def low_stock_products(spark, root):
    """Active products with stock below 10, lowest first."""
    return pr.low_stock_products(Marts(spark, root).dim_product)


def category_trend_monthly(spark, root):
    """Quantity and revenue per category name and calendar month."""
    m = Marts(spark, root)
    return pr.category_trend(m.product_sales, m.dim_product, m.categories, grain="month")


def category_trend_daily(spark, root):
    """Quantity and revenue per category name and day, labelled by year and month."""
    m = Marts(spark, root)
    return pr.category_trend(m.product_sales, m.dim_product, m.categories, grain="day")


def inventory_valuation(spark, root):
    """Stock value at list price of every active product, highest first."""
    return pr.inventory_valuation(Marts(spark, root).dim_product)


def supplier_sales(spark, root):
    """Per supplier name: product fact lines, units and revenue of active products."""
    m = Marts(spark, root)
    return pr.supplier_sales(m.product_sales, m.dim_product, m.suppliers)


# Customer mart reports


def customer_overview(spark, root):
    """Per buying customer: net spend, items and orders."""
    m = Marts(spark, root)
    return cr.customer_overview(m.customer_sales, m.customers)


def top_customers(spark, root):
    """The five customer names with the highest net spend."""
    m = Marts(spark, root)
    return cr.top_customers(m.customer_sales, m.customers)


def customers_by_region(spark, root):
    """Per region: customer-day rows and net spend."""
    m = Marts(spark, root)
    return cr.customers_by_geography(m.customer_sales, m.customers, by="region")


def customers_by_country(spark, root):
    """Per country: customer-day rows and net spend."""
    m = Marts(spark, root)
    return cr.customers_by_geography(m.customer_sales, m.customers, by="country")


def customers_by_region_distinct(spark, root):
    """Per region: distinct buying customers and net spend."""
    m = Marts(spark, root)
    return cr.customers_by_geography(m.customer_sales, m.customers, by="region", distinct=True)


def customer_segments(spark, root):
    """VIP, Premium or Standard for every buying customer by net spend."""
    m = Marts(spark, root)
    return cr.customer_segments(m.customer_sales, m.customers)


# Sales mart reports


def monthly_category_sales(spark, root):
    """Sales fact totals per month and category name."""
    m = Marts(spark, root)
    return sr.monthly_category_sales(m.sales(), m.categories)


def quarterly_top_products(spark, root):
    """First five quarterly product quantities by year and quarter; one global limit."""
    m = Marts(spark, root)
    return sr.quarterly_top_products(m.sales(), m.dim_product)


def employee_sales(spark, root):
    """Per employee name: sales fact lines and their total."""
    m = Marts(spark, root)
    return sr.employee_sales(m.sales(), m.employees)


def customer_spend(spark, root):
    """Per customer name: sales fact total and lines."""
    m = Marts(spark, root)
    return sr.customer_spend(m.sales(), m.customers)


def monthly_growth(spark, root):
    """Growth of each month's sales against the previous month with sales (six places)."""
    return sr.monthly_growth(Marts(spark, root).sales())


def monthly_growth_rounded(spark, root):
    """Monthly growth with the rate rounded to two places."""
    return sr.monthly_growth(Marts(spark, root).sales(), digits=2)


def monthly_growth_calendar(spark, root):
    """Growth against the previous calendar month; months without sales count zero."""
    return sr.monthly_growth_calendar(Marts(spark, root).sales())


def category_month_dashboard(spark, root):
    """Per category and month: sales, units, lines, share of the month and growth."""
    m = Marts(spark, root)
    return sr.category_month_dashboard(m.sales(), m.categories)


# Table rules and validation


def _raw_sources(spark, root, names=None) -> dict[str, DataFrame]:
    """Sources as extracted (not staged), by name."""
    from starmart.sources.readers import read_sources

    return read_sources(spark, root, names)


def primary_key_violations(spark, root):
    """Repeated or NULL keys of every keyed source (order lines by order and product)."""
    from starmart.operators.rules import source_key_violations

    return source_key_violations(_raw_sources(spark, root))


def foreign_key_violations(spark, root):
    """Non-NULL references without a parent row, including discontinued products in the fact."""
    from starmart.operators.rules import foreign_key_violations as check
    from starmart.operators.rules import source_references

    m = Marts(spark, root)
    sources = _raw_sources(spark, root)
    fact = facts.fact_product_sales(m.lines, m.orders, m.products, keyed=False)
    return check(source_references(sources, m.dim_product, fact))


def not_null_violations(spark, root):
    """NULL counts of the sales fact's seven dimension key columns."""
    from starmart.operators.rules import FACT_SALES_KEY_COLUMNS
    from starmart.operators.rules import not_null_violations as check

    return check(Marts(spark, root).sales(supplier_keys=True), FACT_SALES_KEY_COLUMNS)


def type_violations(spark, root):
    """Over-long text and out-of-range stock counts in the sources."""
    from starmart.operators.rules import type_violations as check

    names = ["suppliers", "customers", "products", "order_headers", "categories"]
    return check(_raw_sources(spark, root, names))


def source_quality_report(spark, root, out=None):
    """One validation pass over all sources, written as a table and read back."""
    from starmart.operators.quality import source_quality_report as report
    from starmart.operators.tables import replace_table
    from starmart.session import run_dir

    out = out or run_dir(spark, "source_quality_report")
    path = f"{out}/source_quality_report"
    replace_table(report(_raw_sources(spark, root)).coalesce(1), path)
    return spark.read.parquet(path)


def quarantine_order_lines(spark, root, out=None):
    """Order lines that cannot be loaded cleanly, written to a quarantine table."""
    from starmart.operators.quality import quarantine_order_lines as judge
    from starmart.operators.tables import replace_table
    from starmart.session import run_dir

    out = out or run_dir(spark, "quarantine_order_lines")
    path = f"{out}/quarantine_order_lines"
    sources = _raw_sources(spark, root, ["order_details", "order_headers", "products"])
    replace_table(judge(sources["order_details"], sources["order_headers"], sources["products"]), path)
    return spark.read.parquet(path)


def surrogate_keys(spark, root, start: int = 1):
    """Order lines numbered start..start+n-1 by order, product, price, quantity, discount."""
    from starmart.operators.keys import with_surrogate_key

    lines = Marts(spark, root).source("order_details")
    order = ["order_id", "product_id", "unit_price", "quantity", "discount"]
    return with_surrogate_key(lines, "line_key", order, start=start)


def column_defaults(spark, root, loaded_at=LOADED_AT):
    """Supplier rows with the declared load-time default filled in."""
    suppliers = Marts(spark, root).source("suppliers")
    return staging.with_defaults(suppliers, {"load_date": staging.timestamp_literal(loaded_at)})


# Whole-mart builds (write tables under the session's shared folder)


def _warehouse(spark, job, warehouse):
    """The given warehouse folder, or a fresh one under the shared folder."""
    from starmart.session import run_dir

    return warehouse or run_dir(spark, job)


def load_staging_sources(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Stage the six extracts as tables; one row per table with rows read and staged."""
    from starmart.plans.marts import MartBuild

    build = MartBuild(spark, root, _warehouse(spark, "load_staging_sources", warehouse), loaded_at)
    return build.load_staging()


def build_supplier_mart(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Stage, write dim_supplier and the daily supplier fact; orphans go to a reject table."""
    from starmart.plans import marts

    return marts.build_supplier_mart(
        spark, root, _warehouse(spark, "build_supplier_mart", warehouse), loaded_at
    )


def build_product_mart(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Stage, write the product, category and calendar dimensions and the product fact."""
    from starmart.plans import marts

    return marts.build_product_mart(
        spark, root, _warehouse(spark, "build_product_mart", warehouse), loaded_at
    )


def build_customer_mart(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Stage, write the customer and calendar dimensions and the customer fact."""
    from starmart.plans import marts

    return marts.build_customer_mart(
        spark, root, _warehouse(spark, "build_customer_mart", warehouse), loaded_at
    )


def build_sales_mart(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Stage, write the seven dimensions and the checked sales fact by order year."""
    from starmart.plans import marts

    return marts.build_sales_mart(
        spark, root, _warehouse(spark, "build_sales_mart", warehouse), loaded_at
    )


def build_all_marts(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Stage everything, validate the sources, build the four marts; rows per table."""
    from starmart.plans import marts

    return marts.build_all_marts(
        spark, root, _warehouse(spark, "build_all_marts", warehouse), loaded_at
    )


def kept_marts(spark, root, warehouse, loaded_at):
    """Stage the sources and write the dimensions, with no order loaded yet; the calendar grows with the orders."""
    from starmart.plans import marts, upkeep

    build = marts.MartBuild(spark, root, warehouse, loaded_at)
    build.load_staging()
    build.write_dimensions([name for name in marts.DIMENSION_TABLES if name != "dim_date"])
    return upkeep.KeptMarts(build)


def incremental_mart_load(spark, root, warehouse=None, loaded_at=LOADED_AT):
    """Load the order extracts batch by batch into the four facts; their totals after each batch."""
    from starmart.plans.upkeep import load_extracts

    kept = kept_marts(spark, root, _warehouse(spark, "incremental_mart_load", warehouse), loaded_at)
    orders, lines = kept.build.staged("order_headers"), kept.build.staged("order_details")
    return load_extracts(kept, orders, lines, read_source(spark, root, "order_extracts"))


def publish_reports(spark, root, warehouse=None, loaded_at=LOADED_AT, as_of=AS_OF):
    """Build all marts, then write every mart report as its own table."""
    from starmart.plans import marts

    warehouse = _warehouse(spark, "publish_reports", warehouse)
    marts.build_all_marts(spark, root, warehouse, loaded_at)
    return marts.publish_reports(marts.MartBuild(spark, root, warehouse, loaded_at), as_of)


def query_marts_by_name(spark, root, warehouse=None, loaded_at=LOADED_AT, database="starmart"):
    """Build all marts, name their tables in ``database`` and compare the marts' monthly amounts."""
    from starmart.plans import marts

    warehouse = _warehouse(spark, "query_marts_by_name", warehouse)
    marts.build_all_marts(spark, root, warehouse, loaded_at)
    marts.MartBuild(spark, root, warehouse, loaded_at).register(database)
    return marts.monthly_mart_amounts(spark, database)


# Combined, approximate and modelled reports


def bought_together(spark, root):
    """Per active product, the five products most often bought in the same order."""
    m = Marts(spark, root)
    return tr.bought_together(m.lines, m.dim_product)


def customer_retention(spark, root):
    """Per month of first purchase and later month: returning customers and their spend."""
    return tr.customer_retention(Marts(spark, root).customer_sales)


def restock_plan(spark, root):
    """Active products to reorder, with recent sales and the days their stock lasts."""
    m = Marts(spark, root)
    return tr.restock_plan(m.source("products"), m.suppliers, m.product_sales)


def sales_cube(spark, root):
    """Sales by year, category and customer country with every subtotal."""
    m = Marts(spark, root)
    return tr.sales_cube(m.sales(), m.categories, m.customers)


def line_price_changes(spark, root):
    """Per order line, the price last charged for its product in an earlier order."""
    m = Marts(spark, root)
    return order_flow.line_price_changes(m.source("order_details"), m.source("order_headers"))


def allocate_stock(spark, root):
    """The stock each unshipped order can get now, by required date."""
    m = Marts(spark, root)
    return order_flow.allocate_stock(m.source("order_details"), m.source("order_headers"), m.source("products"))


def open_orders_daily(spark, root):
    """Per day and shipper, orders not yet shipped and how many are overdue."""
    m = Marts(spark, root)
    return order_flow.open_orders_daily(m.source("order_headers"), m.shippers)


def mart_differences(spark, root):
    """Per month and mart, why its amount differs from the value of all lines."""
    from pyspark.sql import functions as F

    from starmart.plans.mart_differences import mart_differences as report

    m = Marts(spark, root)
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("day")
    facts_by_mart = {
        "supplier": m.supplier_purchases.select(F.col("purchase_date").alias("day"), F.col("total_purchase_amount").alias("amount")),
        "product": m.product_sales.select(day, F.col("total_sales").alias("amount")),
        "customer": m.customer_sales.select(day, F.col("total_amount").alias("amount")),
        "sales": m.sales().select(day, F.col("total_amount").alias("amount")),
    }
    return report(m.lines, m.orders, m.products, m.customers, facts_by_mart)


def active_buyers_by_period(spark, root, out=None):
    """Write a summary of the buyers of each day, and read from it how many bought in the last 7, 30 and 90 days."""
    from starmart.operators.tables import replace_table
    from starmart.plans import customer_activity

    path = f"{_warehouse(spark, 'active_buyers_by_period', out)}/daily_buyers"
    replace_table(customer_activity.daily_buyers(Marts(spark, root).customer_sales), path)
    return customer_activity.buyers_by_period(spark.read.parquet(path))


def customer_360(spark, root):
    """One row per customer: orders, first and last order, both marts' spend, segment."""
    from starmart.plans.combined import customer_360 as report

    m = Marts(spark, root)
    return report(m.orders, m.customers, m.customer_sales, m.sales())


def supplier_scorecard(spark, root):
    """One row per supplier: purchases, sales of active products, product counts."""
    from starmart.plans.combined import supplier_scorecard as report

    m = Marts(spark, root)
    return report(m.suppliers, m.products, m.dim_product, m.supplier_purchases, m.product_sales)


def approx_distinct_customers_by_country(spark, root):
    """Estimated distinct buying customers per customer country (HLL sketch)."""
    from pyspark.sql import functions as F

    from starmart.operators.approx import approx_distinct

    m = Marts(spark, root)
    buyers = m.customer_sales.select("customer_id").join(
        m.customers.select("customer_id", "country"), "customer_id"
    )
    return approx_distinct(buyers, "country", "customer_id").orderBy(F.col("country").asc_nulls_last())


def approx_line_value_quantiles(spark, root):
    """Approximate median, 90th and 99th percentile of line value per category."""
    from pyspark.sql import functions as F

    from starmart.operators.approx import approx_quantiles

    m = Marts(spark, root)
    values = m.sales().select(
        "category_id",
        (F.col("quantity_sold") * F.col("unit_price")).cast("double").alias("value"),
    ).join(F.broadcast(m.categories.select("category_id", "category_name")), "category_id")
    return approx_quantiles(values, "category_name", "value").orderBy("category_name")


def approx_top_products(spark, root):
    """Products on at least 1% of all order lines, with their line counts."""
    from starmart.operators.approx import heavy_hitters

    lines = Marts(spark, root).source("order_details")
    return heavy_hitters(lines, "product_id", 0.01).orderBy("product_id")


def customer_value_clusters(spark, root, k: int = 4):
    """RFM clusters of buying customers, 1 being the most valuable."""
    from starmart.operators.clustering import rfm_features, value_clusters

    m = Marts(spark, root)
    return value_clusters(rfm_features(m.customer_sales, m.customers), k=k)


def monthly_sales_forecast(spark, root, horizon: int = 3):
    """Next months' sales fact totals per category, from the monthly history."""
    from starmart.operators.forecast import forecast_by_category

    m = Marts(spark, root)
    monthly = sr.monthly_category_sales(m.sales(), m.categories)
    return forecast_by_category(monthly, horizon)


def late_aware_daily_sales(spark, root):
    """Daily orders and line value over the whole history, late and undated orders set aside."""
    from starmart.plans.late_orders import late_aware_daily_sales as report

    m = Marts(spark, root)
    return report(m.source("order_headers"), m.source("order_details"))


def shipping_performance(spark, root):
    """Orders, shipments, late shipments and mean days to ship per shipper and month."""
    from starmart.plans.shipping_reports import shipping_performance as report

    return report(Marts(spark, root).orders)
