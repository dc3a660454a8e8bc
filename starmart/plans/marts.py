"""Whole-mart builds: staging, dimensions and facts written as tables.

A build writes into a warehouse folder, one Parquet folder per table.  Every
write replaces, never appends, so a build that stops part way is restarted
from the beginning and ends with the same tables.  Each step reads the
tables the previous step wrote, which also cuts the lineage: a lost executor
only costs the step it was running.  Order: staging, then dimensions, then
facts.

Incremental loads of the sales fact (:meth:`MartBuild.append_sales_batch`)
add each batch as a partition of its own beside the built rows.  The finished
partition is renamed into place, so it is there whole or not at all: a batch
that is loaded again is skipped, and one whose load stopped is loaded anew.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators import quality, rules
from starmart.operators.keys import with_file_keys
from starmart.operators.tables import (
    ReferenceViolation,
    check_keys,
    publish_folder,
    read_table,
    replace_table,
    swap_in,
    table_exists,
)
from starmart.sources import staging
from starmart.sources.readers import check_files, read_source
from starmart.sources.schemas import SOURCES, STAGED_SOURCES, TEXT_CUSTOMER_KEYS

LOADED_AT = "2026-01-01 00:00:00"

STAGING_TABLES = list(STAGED_SOURCES.values())
DIMENSION_TABLES = [
    "dim_supplier",
    "dim_product",
    "dim_category",
    "dim_customer",
    "dim_date",
    "dim_employee",
    "dim_shipper",
]
DIMENSION_KEYS = {
    "dim_supplier": "supplier_id",
    "dim_product": "product_id",
    "dim_category": "category_id",
    "dim_customer": "customer_id",
    "dim_date": "date_id",
    "dim_employee": "employee_id",
    "dim_shipper": "shipper_id",
}
FACT_TABLES = [
    "fact_supplier_purchases",
    "fact_product_sales",
    "fact_customer_sales",
    "fact_sales",
]


# Independent writes submitted at once; Spark's scheduler runs their jobs side
# by side, so small dimension and report writes do not leave executors idle.
CONCURRENT_WRITES = 4


# The partition of ``fact_sales`` that a build writes; each later batch has its own.
BUILT = "built"


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _with_order_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("order_year", F.call_function("div", F.col("date_id"), F.lit(10000)).cast("int"))


def in_parallel(*steps):
    """Run independent build steps on threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


class MartBuild:
    """Builds the marts of one source folder into one warehouse folder.

    ``specs`` replaces the declared tables of some sources, by name.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: str, loaded_at=LOADED_AT, specs=None):
        self.spark = spark
        self.root = root
        self.warehouse = warehouse.rstrip("/")
        self.loaded_at = loaded_at
        self.specs = SOURCES | (specs or {})
        self.counts: dict[str, int] = {}

    # tables
    def path(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by=None, path: str | None = None) -> None:
        """Replace table ``name``; its row count is observed during the write itself."""
        seen = Observation(f"rows_{name}")
        replace_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path or self.path(name), partition_by)
        self.counts[name] = seen.get["rows"]

    def keyed(self, rows: DataFrame, key: str, start: int = 1) -> DataFrame:
        """``rows`` with ``key`` from ``start`` on; they are written once without it, in a work folder of their own."""
        path = self.path(f"_work_rows_{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return with_file_keys(self.spark.read.schema(rows.schema).parquet(path), key, start)

    def row_count(self, name: str) -> int:
        if name not in self.counts:
            self.counts[name] = self.table(name).count()
        return self.counts[name]

    # staging
    def load_staging(self, names=tuple(STAGED_SOURCES)) -> DataFrame:
        """Stage the six extracts, or only ``names``; returns table_name, rows_read, rows_staged.

        The schema of every source file is checked from its footer before anything
        is written, so an unreadable type stops the load with no table
        changed.  Over-long text is staged unchanged and reported in the
        ``staging_type_violations`` table.
        """
        tables = {name: STAGED_SOURCES[name] for name in names}
        check_files(self.spark, self.root, {name: self.specs[name] for name in names})
        sources = {name: read_source(self.spark, self.root, name, self.specs[name]) for name in names}
        reads = {}

        def stage_one(name, table):
            reads[name] = Observation(f"read_{name}")
            observed = sources[name].observe(reads[name], F.count(F.lit(1)).alias("rows"))
            self.write(table, staging.stage(observed, self.specs[name], self.loaded_at))

        in_parallel(*[lambda n=n, t=t: stage_one(n, t) for n, t in tables.items()])
        counts = [
            (name, reads[name].get["rows"], self.row_count(table)) for name, table in tables.items()
        ]
        self.write(
            "staging_type_violations",
            rules.type_violations({n: self.staged(n) for n in names}).coalesce(1),
        )
        return self.spark.createDataFrame(
            counts, "table_name string, rows_read bigint, rows_staged bigint"
        )

    def staged(self, source: str) -> DataFrame:
        return self.table(STAGED_SOURCES[source])

    def reference(self, name: str) -> DataFrame:
        """A fixed reference list that is not staged (employees, shippers)."""
        return read_source(self.spark, self.root, name)

    # dimensions
    def write_dimensions(self, names=DIMENSION_TABLES, orders: DataFrame | None = None) -> None:
        """Write dimensions; a dimension whose key repeats is refused before it is written."""
        builders = {
            "dim_supplier": lambda: dims.dim_supplier(self.staged("suppliers")),
            "dim_product": lambda: dims.dim_product(self.staged("products")),
            "dim_category": lambda: dims.dim_category(self.staged("categories")),
            "dim_customer": lambda: dims.dim_customer(self.staged("customers")),
            "dim_date": lambda: dims.dim_date(orders if orders is not None else self.staged("order_headers")),
            "dim_employee": lambda: dims.dim_employee(self.reference("employees")),
            "dim_shipper": lambda: dims.dim_shipper(self.reference("shippers")),
        }

        def checked(name):
            dimension = builders[name]()
            check_keys(dimension, [DIMENSION_KEYS[name]])
            self.write(name, dimension)

        in_parallel(*[lambda n=n: checked(n) for n in names])

    def extend_calendar(self, orders: DataFrame) -> None:
        """Add the days of ``orders`` that the calendar lacks; existing days stay as they are."""
        calendar = read_table(self.spark, self.path("dim_date"))
        if calendar is None:
            self.write("dim_date", dims.dim_date(orders))
        else:
            dims.extend_dim_date(calendar, orders).write.mode("append").parquet(self.path("dim_date"))

    def write_stock_report(self) -> None:
        """Stock values that do not fit the product dimension's smallint."""
        report = rules.type_violations({"products": self.staged("products")}).where(
            F.col("rule") == "out_of_range"
        )
        self.write("product_stock_violations", report.coalesce(1))

    # facts
    def write_supplier_fact(self) -> None:
        """Daily supplier fact; rows whose supplier is unknown go to a reject table."""
        fact = facts.fact_supplier_purchases(
            self.staged("order_details"),
            self.staged("order_headers"),
            self.staged("products"),
            keyed=False,
        )
        known = self.table("dim_supplier").select("supplier_id", F.lit(True).alias("known"))
        flagged = fact.join(known, "supplier_id", "left").withColumn(
            "orphan", F.col("supplier_id").isNotNull() & F.col("known").isNull()
        ).drop("known")
        self.write("_work_supplier_fact", flagged)
        work = self.table("_work_supplier_fact")
        columns = ["supplier_id", "purchase_date", "total_purchase_amount", "number_of_products"]
        in_parallel(
            lambda: self.write(
                "fact_supplier_purchases",
                self.keyed(work.where(~F.col("orphan")).select(*columns), "purchase_id"),
            ),
            lambda: self.write(
                "fact_supplier_purchases_rejects",
                self.keyed(work.where(F.col("orphan")).select(*columns), "purchase_id"),
            ),
        )

    def write_product_fact(self) -> None:
        fact = facts.fact_product_sales(
            self.staged("order_details"),
            self.staged("order_headers"),
            self.table("dim_product"),
            self.table("dim_date"),
            keyed=False,
        )
        self.write("fact_product_sales", self.keyed(fact, "fact_sales_id"))

    def write_customer_fact(self) -> None:
        fact = facts.fact_customer_sales(
            self.staged("order_details"),
            self.staged("order_headers"),
            self.table("dim_customer"),
            self.table("dim_date"),
            keyed=False,
        )
        self.write("fact_customer_sales", self.keyed(fact, "fact_customer_sales_id"))

    def sales_rows(self, lines: DataFrame, orders: DataFrame, with_order: bool = False) -> DataFrame:
        """Unkeyed sales fact rows of ``lines`` against the written dimensions."""
        return facts.fact_sales(
            lines,
            orders,
            self.table("dim_customer"),
            self.table("dim_product"),
            self.table("dim_employee"),
            self.table("dim_category"),
            self.table("dim_shipper"),
            self.table("dim_supplier"),
            self.table("dim_date"),
            keyed=False,
            with_order=with_order,
        )

    def sales_key_violations(self, fact: DataFrame) -> DataFrame:
        checks = [
            (column, self.table(dim), column)
            for column, dim in [
                ("date_id", "dim_date"),
                ("customer_id", "dim_customer"),
                ("product_id", "dim_product"),
                ("employee_id", "dim_employee"),
                ("category_id", "dim_category"),
                ("shipper_id", "dim_shipper"),
                ("supplier_id", "dim_supplier"),
            ]
        ]
        return rules.key_column_violations(fact, checks, "fact_sales")

    def write_sales_fact(self, lines: DataFrame | None = None, orders: DataFrame | None = None) -> None:
        """Line-level sales fact partitioned by load and order year, checked before it is published.

        The fact is written to a new folder, every non-NULL key is checked
        against its dimension, and only then is the folder renamed into place,
        together with the log of its highest key.  Without ``lines`` and
        ``orders`` it covers all that is staged.
        """
        rows = self.sales_rows(
            self.staged("order_details") if lines is None else lines,
            self.staged("order_headers") if orders is None else orders,
        )
        staged_path = self.path(f"_work_fact_sales_{uuid.uuid4().hex}")
        keyed = _with_order_year(self.keyed(rows, "sales_id"))
        self.write("fact_sales", keyed, ["order_year"], path=f"{staged_path}/load_batch={BUILT}")
        written = self.spark.read.parquet(staged_path)
        bad = self.sales_key_violations(written).limit(5).collect()
        if bad:
            raise ReferenceViolation(f"fact_sales keys missing from dimensions: {bad}")
        self._log_keys(staged_path, BUILT, self.counts["fact_sales"])
        swap_in(self.spark, staged_path, self.path("fact_sales"))

    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales").select("sales_id", *facts.FACT_SALES_COLUMNS)

    # incremental sales loads
    def _log_keys(self, fact_path: str, batch_id: str, last_key: int) -> None:
        """Reserve the keys up to ``last_key``; the log lies in the fact's folder, hidden from its readers."""
        row = self.spark.createDataFrame([(batch_id, last_key)], "batch_id string, last_key bigint")
        row.coalesce(1).write.mode("append").parquet(f"{fact_path}/_keys")

    def append_sales_batch(self, batch_id: str, lines: DataFrame, orders: DataFrame) -> bool:
        """Load one batch of staged order lines and headers into ``fact_sales``.

        Returns False, writing nothing, when the fact already has the batch.
        Otherwise the calendar is extended to the batch's order dates, and
        the batch's rows get keys after all keys handed out so far, whether
        the fact was built by :meth:`write_sales_fact` or by earlier batches.
        Existing rows are never rewritten.  Keys are reserved before the rows
        are published, so a load that stops in between leaves a gap in the
        keys but never a repeat.  Load one batch at a time.
        """
        if batch_id == BUILT or not re.fullmatch(r"[A-Za-z0-9.-]+", batch_id):
            raise ValueError(f"a batch id has letters, digits, dots and hyphens, and is not {BUILT!r}: {batch_id!r}")
        fact_path = self.path("fact_sales")
        target = f"{fact_path}/load_batch={batch_id}"
        if table_exists(self.spark, target):
            return False
        self.extend_calendar(orders)
        log = read_table(self.spark, f"{fact_path}/_keys")
        last_key = 0 if log is None else log.agg(F.max("last_key")).first()[0]
        rows = self.keyed(self.sales_rows(lines, orders), "sales_id", start=last_key + 1)
        written = Observation(f"batch_{batch_id}")
        staged_path = self.path(f"_work_batch_{uuid.uuid4().hex}")
        _with_order_year(rows).observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy(
            "order_year"
        ).parquet(staged_path)
        self._log_keys(fact_path, batch_id, last_key + written.get["rows"])
        publish_folder(self.spark, staged_path, target)
        self.counts.pop("fact_sales", None)
        return True

    # tables by name
    def register(self, database: str) -> None:
        """Make every dimension and fact a view in ``database``, to be queried by name.

        A view reads whatever its table's folder holds at the time, so rebuilt
        tables and appended batches show under the same names.
        """
        schema = _quoted(database)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{self.path('_views')}'")
        for name in DIMENSION_TABLES + FACT_TABLES:
            columns = "* EXCEPT (load_batch)" if name == "fact_sales" else "*"
            source = _quoted(self.path(name))
            self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {columns} FROM parquet.{source}")

    # validations
    def write_validations(self) -> None:
        """Source validation reports, kept as tables next to the marts."""
        sources = {name: read_source(self.spark, self.root, name) for name in SOURCES}
        in_parallel(
            lambda: self.write("primary_key_violations", rules.source_key_violations(sources)),
            lambda: self.write(
                "foreign_key_violations",
                rules.foreign_key_violations(rules.source_references(sources)),
            ),
            lambda: self.write("type_violations", rules.type_violations(sources).coalesce(1)),
        )
        report = quality.source_quality_report(
            sources,
            self.table("primary_key_violations"),
            self.table("foreign_key_violations"),
            self.table("type_violations"),
        )
        self.write("source_quality_report", report.coalesce(1))


def build_supplier_mart(spark, root, warehouse, loaded_at=LOADED_AT) -> DataFrame:
    """Stage, write dim_supplier, then the daily supplier fact (orphans rejected)."""
    build = MartBuild(spark, root, warehouse, loaded_at)
    build.load_staging()
    build.write_dimensions(["dim_supplier"])
    build.write_supplier_fact()
    return build.table("fact_supplier_purchases")


def build_product_mart(spark, root, warehouse, loaded_at=LOADED_AT) -> DataFrame:
    """Stage, write the product, category and calendar dimensions, then the product fact."""
    build = MartBuild(spark, root, warehouse, loaded_at)
    build.load_staging()
    build.write_dimensions(["dim_product", "dim_category", "dim_date"])
    build.write_stock_report()
    build.write_product_fact()
    return build.table("fact_product_sales")


def build_customer_mart(spark, root, warehouse, loaded_at=LOADED_AT, text_keys=False) -> DataFrame:
    """Stage, write the customer and calendar dimensions, then the customer fact.

    With ``text_keys`` the customers' keys are text in all tables, and only the
    three sources that the mart needs are staged.
    """
    build = MartBuild(spark, root, warehouse, loaded_at, TEXT_CUSTOMER_KEYS if text_keys else None)
    if text_keys:
        build.load_staging(("customers", "order_headers", "order_details"))
    else:
        build.load_staging()
    build.write_dimensions(["dim_customer", "dim_date"])
    build.write_customer_fact()
    return build.table("fact_customer_sales")


def build_sales_mart(spark, root, warehouse, loaded_at=LOADED_AT) -> DataFrame:
    """Stage, write the seven dimensions, then the checked sales fact by order year."""
    build = MartBuild(spark, root, warehouse, loaded_at)
    build.load_staging()
    build.write_dimensions()
    build.write_sales_fact()
    return build.fact_sales()


def build_all_marts(spark, root, warehouse, loaded_at=LOADED_AT) -> DataFrame:
    """Stage all sources and build the four marts; returns table_name, row_count.

    The source validations run alongside staging (both read the extracts)
    and keep their reports as tables; dimensions follow, then the facts.
    """
    build = MartBuild(spark, root, warehouse, loaded_at)
    in_parallel(build.load_staging, build.write_validations)
    in_parallel(build.write_dimensions, build.write_stock_report)
    in_parallel(
        build.write_supplier_fact,
        build.write_product_fact,
        build.write_customer_fact,
        build.write_sales_fact,
    )
    counts = [(name, build.row_count(name)) for name in STAGING_TABLES + DIMENSION_TABLES + FACT_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def monthly_mart_amounts(spark: SparkSession, database: str) -> DataFrame:
    """Amounts of the four facts side by side, per calendar month, read by table name.

    Rows without a date form a month of their own.  The marts treat discounts
    and discontinued products differently, so their amounts differ.
    """
    amounts = {
        "supplier_amount": ("fact_supplier_purchases", "total_purchase_amount", "purchase_date"),
        "product_amount": ("fact_product_sales", "total_sales", None),
        "customer_amount": ("fact_customer_sales", "total_amount", None),
        "sales_amount": ("fact_sales", "total_amount", None),
    }
    parts = []
    for name, (table, amount, day) in amounts.items():
        year = f"year({day})" if day else "CAST(date_id DIV 10000 AS INT)"
        month = f"month({day})" if day else "CAST(date_id DIV 100 % 100 AS INT)"
        columns = ", ".join(f"{f'SUM({amount})' if n == name else 'NULL'} AS {n}" for n in amounts)
        parts.append(f"SELECT {year} AS year, {month} AS month, {columns} FROM {_quoted(database)}.{table} GROUP BY 1, 2")
    sums = ", ".join(f"CAST(SUM({n}) AS DECIMAL(28,2)) AS {n}" for n in amounts)
    return spark.sql(f"SELECT year, month, {sums} FROM ({' UNION ALL '.join(parts)}) GROUP BY year, month")


REPORTS = [
    "supplier_performance",
    "supplier_performance_rounded",
    "supplier_monthly_spend",
    "supplier_product_costs",
    "supplier_product_costs_rounded",
    "supplier_transactions",
    "supplier_top_products",
    "top_products",
    "low_stock_products",
    "category_trend_monthly",
    "category_trend_daily",
    "inventory_valuation",
    "supplier_sales",
    "customer_overview",
    "top_customers",
    "customers_by_region",
    "customers_by_country",
    "customer_segments",
    "monthly_category_sales",
    "quarterly_top_products",
    "employee_sales",
    "customer_spend",
    "monthly_growth",
    "monthly_growth_rounded",
]


def mart_reports(build: MartBuild, as_of) -> dict[str, DataFrame]:
    """The 24 mart reports over the tables of a finished build."""
    from starmart.plans import customer_reports as cr
    from starmart.plans import product_reports as pr
    from starmart.plans import sales_reports as sr
    from starmart.plans import supplier_reports as spr

    t = build.table
    lines, products = build.staged("order_details"), build.staged("products")
    snapshot = facts.fact_supplier_snapshot(lines, products, as_of, keyed=False)
    purchases, suppliers = t("fact_supplier_purchases"), t("dim_supplier")
    product_sales, dim_product = t("fact_product_sales"), t("dim_product")
    customer_sales, customers = t("fact_customer_sales"), t("dim_customer")
    sales, calendar, categories = build.fact_sales(), t("dim_date"), t("dim_category")
    return {
        "supplier_performance": spr.supplier_performance(snapshot, suppliers),
        "supplier_performance_rounded": spr.supplier_performance(purchases, suppliers, digits=2),
        "supplier_monthly_spend": spr.supplier_monthly_spend(purchases, suppliers),
        "supplier_product_costs": spr.supplier_product_costs(lines, products, suppliers),
        "supplier_product_costs_rounded": spr.supplier_product_costs(
            lines, products, suppliers, digits=2
        ),
        "supplier_transactions": spr.supplier_transactions(purchases, suppliers),
        "supplier_top_products": spr.supplier_top_products(lines, products, suppliers),
        "top_products": pr.top_products(product_sales, dim_product),
        "low_stock_products": pr.low_stock_products(dim_product),
        "category_trend_monthly": pr.category_trend(
            product_sales, dim_product, categories, calendar, grain="month"
        ),
        "category_trend_daily": pr.category_trend(
            product_sales, dim_product, categories, calendar, grain="day"
        ),
        "inventory_valuation": pr.inventory_valuation(dim_product),
        "supplier_sales": pr.supplier_sales(product_sales, dim_product, suppliers),
        "customer_overview": cr.customer_overview(customer_sales, customers),
        "top_customers": cr.top_customers(customer_sales, customers),
        "customers_by_region": cr.customers_by_geography(customer_sales, customers, "region"),
        "customers_by_country": cr.customers_by_geography(customer_sales, customers, "country"),
        "customer_segments": cr.customer_segments(customer_sales, customers),
        "monthly_category_sales": sr.monthly_category_sales(sales, categories, calendar),
        "quarterly_top_products": sr.quarterly_top_products(sales, dim_product, calendar),
        "employee_sales": sr.employee_sales(sales, t("dim_employee")),
        "customer_spend": sr.customer_spend(sales, customers),
        "monthly_growth": sr.monthly_growth(sales, calendar),
        "monthly_growth_rounded": sr.monthly_growth(sales, calendar, digits=2),
    }


def publish_reports(build: MartBuild, as_of) -> DataFrame:
    """Write every mart report as its own table; returns report_name, row_count.

    Each report table carries ``row_order``, increasing in the report's
    order (taken right after its sort, so it follows the sorted partitions),
    because a Parquet scan does not return rows in a fixed order.
    """
    reports = mart_reports(build, as_of)

    def publish(name, report):
        build.write(f"reports/{name}", report.withColumn("row_order", F.monotonically_increasing_id()))

    in_parallel(*[lambda n=n, r=r: publish(n, r) for n, r in reports.items()])
    counts = [(name, build.row_count(f"reports/{name}")) for name in reports]
    return build.spark.createDataFrame(counts, "report_name string, row_count bigint")


# Reference SQL (DuckDB) over the source tables: row counts of the builds.


def _build_all_marts_sql() -> str:
    from starmart.operators import dimensions as d
    from starmart.operators.facts import (
        FACT_CUSTOMER_SALES_SQL,
        FACT_PRODUCT_SALES_SQL,
        FACT_SALES_SQL,
        FACT_SUPPLIER_PURCHASES_SQL,
    )
    from starmart.sources.staging import LOAD_STAGING_SOURCES_SQL

    kept_supplier_rows = (
        f"SELECT * FROM ({FACT_SUPPLIER_PURCHASES_SQL}) f WHERE f.supplier_id IS NULL "
        f"OR f.supplier_id IN (SELECT supplier_id FROM suppliers)"
    )
    tables = [
        ("dim_supplier", d.DIM_SUPPLIER_SQL),
        ("dim_product", d.DIM_PRODUCT_SQL),
        ("dim_category", d.DIM_CATEGORY_SQL),
        ("dim_customer", d.DIM_CUSTOMER_SQL),
        ("dim_date", d.DIM_DATE_SQL),
        ("dim_employee", d.DIM_EMPLOYEE_SQL),
        ("dim_shipper", d.DIM_SHIPPER_SQL),
        ("fact_supplier_purchases", kept_supplier_rows),
        ("fact_product_sales", FACT_PRODUCT_SALES_SQL),
        ("fact_customer_sales", FACT_CUSTOMER_SALES_SQL),
        ("fact_sales", FACT_SALES_SQL),
    ]
    staging = (
        f"SELECT 'staging_' || CASE table_name WHEN 'order_headers' THEN 'orders' ELSE table_name END "
        f"AS table_name, rows_staged AS row_count FROM ({LOAD_STAGING_SOURCES_SQL})"
    )
    counts = [f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})" for name, sql in tables]
    return "\nUNION ALL\n".join([staging] + counts)


BUILD_ALL_MARTS_SQL = _build_all_marts_sql()


def _publish_reports_sql() -> str:
    from starmart.plans import customer_reports as cr
    from starmart.plans import product_reports as pr
    from starmart.plans import sales_reports as sr
    from starmart.plans import supplier_reports as spr

    modules = (spr, pr, cr, sr)
    parts = []
    for name in REPORTS:
        constant = f"{name.upper()}_SQL"
        sql = next(getattr(m, constant) for m in modules if hasattr(m, constant))
        parts.append(f"SELECT '{name}' AS report_name, COUNT(*) AS row_count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


PUBLISH_REPORTS_SQL = _publish_reports_sql()
