"""Streaming jobs over order lines: the sales fact, category totals, segments.

Order lines are read as a stream of Parquet files with their declared
schema; order headers and dimensions are static tables that already hold
every row.  Each line is enriched by stream-static joins exactly as the
batch builders define it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.money import money_sum, to_money
from starmart.operators import facts
from starmart.operators.keys import with_row_keys
from starmart.plans.customer_reports import segment_of
from starmart.sources.schemas import ORDER_DETAILS
from starmart.sources.staging import stage
from starmart.streaming.common import BATCH, run, write_batch

# Keys of micro-batch b are b * KEY_BLOCK + 1 .. b * KEY_BLOCK + n.
KEY_BLOCK = 1 << 40


def line_stream(spark: SparkSession, landing: str, loaded_at, max_files: int = 1000) -> DataFrame:
    """Staged order lines from Parquet files landing in ``landing``."""
    raw = (
        spark.readStream.schema(ORDER_DETAILS.schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )
    return stage(raw, ORDER_DETAILS, loaded_at)


class SalesContext:
    """The static side of the sales fact: headers and the dimensions."""

    def __init__(self, orders, customers, dim_product, employees, categories, shippers, suppliers,
                 calendar=None):
        self.orders = orders
        self.customers = customers
        self.dim_product = dim_product
        self.employees = employees
        self.categories = categories
        self.shippers = shippers
        self.suppliers = suppliers
        self.calendar = calendar

    def rows(self, lines: DataFrame, rate_discount: bool = False) -> DataFrame:
        return facts.fact_sales(
            lines,
            self.orders,
            self.customers,
            self.dim_product,
            self.employees,
            self.categories,
            self.shippers,
            self.suppliers,
            self.calendar,
            rate_discount=rate_discount,
            keyed=False,
        )


def stream_fact_sales(lines: DataFrame, context: SalesContext, table: str, checkpoint: str,
                      available_now: bool = True):
    """Append each micro-batch's enriched lines to the sales fact at ``table``.

    ``sales_id`` is distinct and never NULL: micro-batch ``b`` numbers its
    rows from ``b * KEY_BLOCK + 1``.  A replayed micro-batch replaces its own
    partition, so a restart neither drops nor repeats a line.
    """

    def load(batch: DataFrame, batch_id: int):
        keyed = with_row_keys(context.rows(batch), "sales_id", start=batch_id * KEY_BLOCK + 1)
        write_batch(keyed, table, batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def stream_monthly_category_sales(lines: DataFrame, context: SalesContext, table: str,
                                  checkpoint: str, available_now: bool = True):
    """Running sales totals per (year, month, category name), kept in the state store.

    No watermark: a late line for an old month still updates that month, and
    the state is bounded by months times categories.  Each trigger writes
    the complete, current totals as its own partition of the small results
    table; :func:`current_category_totals` reads the latest.
    """
    rows = context.rows(lines).where(
        F.col("date_id").isNotNull() & F.col("category_id").isNotNull()
    )
    names = F.broadcast(context.categories.select("category_id", "category_name"))
    named = rows.join(names, "category_id").select(
        F.call_function("div", F.col("date_id"), F.lit(100)).alias("year_month"),
        "category_name",
        "total_amount",
    )
    totals = named.groupBy("year_month", "category_name").agg(
        F.sum("total_amount").alias("total_sales")
    )

    def publish(batch: DataFrame, batch_id: int):
        totals_now = batch.select(
            F.pmod(F.col("year_month"), F.lit(100)).cast("int").alias("month"),
            F.call_function("div", F.col("year_month"), F.lit(100)).cast("int").alias("year"),
            "category_name",
            F.col("total_sales").cast("decimal(28,2)").alias("total_sales"),
        )
        write_batch(totals_now, table, batch_id)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)


def current_category_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete totals written by :func:`stream_monthly_category_sales`."""
    written = spark.read.parquet(table)
    latest = written.agg(F.max(BATCH)).first()[0]
    return written.where(F.col(BATCH) == latest).drop(BATCH)


def stream_customer_spend(lines: DataFrame, orders: DataFrame, customers: DataFrame, table: str,
                          checkpoint: str, available_now: bool = True):
    """Keep each customer's running net spend per day as lines arrive.

    The state store holds the exact net amount of every customer and day, so
    a customer with a large share of all lines is summed on every task first
    and then spread over its days.  Each micro-batch writes the days it
    changed; :func:`current_spend` and :func:`current_segments` read the
    latest amounts.
    """
    dated = orders.where(F.col("order_date").isNotNull()).join(
        customers.select("customer_id"), "customer_id"
    )
    headers = dated.select("order_id", "customer_id", date_key("order_date").alias("date_id"))
    net = F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.col("discount"))
    days = (
        lines.select("order_id", net.alias("net"))
        .join(headers, "order_id")
        .groupBy("customer_id", "date_id")
        .agg(to_money(F.sum("net"), 28).alias("total_amount"))
    )

    def load(batch: DataFrame, batch_id: int):
        write_batch(batch, table, batch_id)

    writer = days.writeStream.outputMode("update").foreachBatch(load).option(
        "checkpointLocation", checkpoint
    )
    return run(writer, available_now)


def current_spend(spark: SparkSession, table: str) -> DataFrame:
    """customer_id and spend: the latest amounts of a customer's days, each rounded once to cents.

    A customer whose lines all lack a net amount has a NULL spend.
    """
    # A struct is never NULL, so a day's latest amount counts even where it is NULL.
    latest = F.max_by(F.struct("total_amount"), F.col(BATCH)).alias("now")
    days = spark.read.parquet(table).groupBy("customer_id", "date_id").agg(latest)
    return days.groupBy("customer_id").agg(money_sum("now.total_amount").alias("spend"))


def current_segments(spark: SparkSession, table: str, customers: DataFrame) -> DataFrame:
    """The segment of every customer with lines, by the latest spend."""
    names = customers.select("customer_id", "company_name")
    return current_spend(spark, table).join(names, "customer_id").select(
        "customer_id", "company_name", segment_of(F.col("spend")).alias("customer_segment")
    )
