"""Reports that follow orders through time: prices, the backlog and the stock they wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.running import before_in_group


def line_price_changes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per line of a dated order, the price last charged for its product in an earlier order.

    Orders follow each other by date, then id.  An order with several prices
    for a product passes the highest on; one without any price is skipped.
    Lines of one order share the previous price.  The busiest product's orders
    are searched by many tasks.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    sold = lines.select("order_id", "product_id", "unit_price").join(dated, "order_id")
    per_order = sold.groupBy("product_id", "order_date", "order_id").agg(F.max("unit_price").alias("price"))
    charged = per_order.withColumn("charged", F.when(F.col("price").isNotNull(), F.struct("price", "order_date")))
    earlier = before_in_group(charged.drop("price"), "product_id", ["order_date", "order_id"], lasts={"previous": "charged"})
    rows = sold.join(earlier.select("order_id", "product_id", "previous"), ["order_id", "product_id"])
    return rows.select(
        "order_id",
        "product_id",
        "order_date",
        "unit_price",
        F.col("previous.price").alias("previous_price"),
        F.col("previous.order_date").alias("previous_date"),
        (F.col("unit_price") - F.col("previous.price")).cast("decimal(28,2)").alias("price_change"),
    )


def allocate_stock(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Give each product's stock to its unshipped orders by required date, then order id.

    An order gets all it asks for while the stock lasts, then what is left,
    then nothing.  Lines without a positive quantity ask for nothing, and an
    unknown or negative stock is none.  Orders without a required date come last.
    """
    waiting = orders.where(F.col("shipped_date").isNull()).select("order_id", "required_date")
    wanted = lines.where("quantity > 0").join(waiting, "order_id").groupBy("product_id", "required_date", "order_id").agg(
        F.sum("quantity").alias("units_ordered")
    )
    stock = products.select("product_id", F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).alias("stock"))
    wanted = wanted.join(stock, "product_id")
    served = before_in_group(wanted, "product_id", ["required_date", "order_id"], sums={"before": "units_ordered"})
    left = F.greatest(F.col("stock") - F.col("before"), F.lit(0))
    return served.select(
        "order_id", "product_id", "required_date", "units_ordered", F.least("units_ordered", left).cast("bigint").alias("units_allocated")
    )


def open_orders_daily(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per day and shipper, orders placed but not yet shipped at the day's end, and how many are overdue.

    Unknown and missing shippers are one, with a NULL id.  An order opens on
    its order date and closes on its shipping date, and is overdue from the day
    after its required date.  Only openings and closings are counted, never the
    days between, so a long wait costs no more than a short one.
    """
    # The shippers are a short list that does not grow.
    known = F.broadcast(shippers.select("shipper_id"))
    placed = orders.where(F.col("order_date").isNotNull()).join(known, F.col("ship_via") == F.col("shipper_id"), "left")
    opened = placed.where("shipped_date is null or shipped_date > order_date")
    late_from = F.greatest("order_date", F.date_add("required_date", 1))
    late = F.when(F.col("required_date").isNotNull() & (F.col("shipped_date").isNull() | (late_from < F.col("shipped_date"))), late_from)
    event = lambda day, open_, overdue: F.struct(day.alias("day"), F.lit(open_).alias("opened"), F.lit(overdue).alias("late"))
    events = F.array(
        event(F.col("order_date"), 1, 0),
        event(F.col("shipped_date"), -1, 0),
        event(late, 0, 1),
        event(F.when(late.isNotNull(), F.col("shipped_date")), 0, -1),
    )
    changes = opened.select("shipper_id", F.inline(events)).where("day is not null")
    changes = changes.groupBy("shipper_id", "day").agg(F.sum("opened").alias("opened"), F.sum("late").alias("late"))
    # From here on there is one row per shipper and day.
    last = orders.agg(F.max("order_date")).scalar()
    days = changes.groupBy("shipper_id").agg(F.min("day").alias("first")).withColumn("last", last).where("first <= last")
    days = days.select(F.col("shipper_id").alias("shipper"), F.explode(F.sequence("first", "last")).alias("on"))
    filled = days.join(changes, F.col("shipper").eqNullSafe(F.col("shipper_id")) & (F.col("on") == F.col("day")), "left")
    so_far = Window.partitionBy("shipper").orderBy("on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint")
    return filled.select(
        F.col("on").alias("day"), F.col("shipper").alias("shipper_id"), total("opened").alias("open_orders"), total("late").alias("overdue_orders")
    ).where("open_orders > 0")


# Reference SQL (DuckDB) over the source tables.

LINE_PRICE_CHANGES_SQL = """
WITH sold AS (SELECT l.order_id, l.product_id, l.unit_price, h.order_date
              FROM order_details l JOIN order_headers h ON h.order_id = l.order_id WHERE h.order_date IS NOT NULL),
charged AS (SELECT product_id, order_date, order_id, MAX(unit_price) AS price FROM sold GROUP BY ALL),
earlier AS (SELECT product_id, order_id, last_value(price IGNORE NULLS) OVER w AS previous_price,
                   last_value(CASE WHEN price IS NOT NULL THEN order_date END IGNORE NULLS) OVER w AS previous_date
            FROM charged
            WINDOW w AS (PARTITION BY product_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT s.order_id, s.product_id, s.order_date, s.unit_price, e.previous_price, e.previous_date,
       CAST(s.unit_price - e.previous_price AS DECIMAL(28,2)) AS price_change
FROM sold s JOIN earlier e ON e.order_id = s.order_id AND e.product_id = s.product_id
"""

ALLOCATE_STOCK_SQL = """
WITH wanted AS (SELECT l.order_id, l.product_id, h.required_date, CAST(SUM(l.quantity) AS BIGINT) AS units_ordered,
                       greatest(coalesce(any_value(p.units_in_stock), 0), 0) AS stock
                FROM order_details l JOIN order_headers h ON h.order_id = l.order_id AND h.shipped_date IS NULL
                JOIN products p ON p.product_id = l.product_id WHERE l.quantity > 0 GROUP BY 1, 2, 3),
served AS (SELECT *, SUM(units_ordered) OVER (PARTITION BY product_id ORDER BY required_date NULLS LAST, order_id) AS so_far FROM wanted)
SELECT order_id, product_id, required_date, units_ordered,
       CAST(greatest(least(units_ordered, stock - so_far + units_ordered), 0) AS BIGINT) AS units_allocated
FROM served
"""

OPEN_ORDERS_DAILY_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM order_headers)
SELECT d.day, s.shipper_id, COUNT(*) AS open_orders, COUNT(*) FILTER (h.required_date < d.day) AS overdue_orders
FROM d JOIN order_headers h ON h.order_date <= d.day AND (h.shipped_date IS NULL OR h.shipped_date > d.day)
LEFT JOIN shippers s ON s.shipper_id = h.ship_via
GROUP BY d.day, s.shipper_id
"""
