"""Fact builders.

Every builder takes staged tables (or dimensions) and returns the fact's rows;
``keyed=True`` prepends the surrogate key as the fact's first column.  Keys
are costly (one more shuffle), so reports build their facts unkeyed.

The marts use three revenue formulas on purpose and are not expected to
reconcile: supplier and product facts ignore the discount, the customer fact
applies it as a rate, and the sales fact subtracts it as an amount of money.

Join strategy.  Order lines are the table that grows fastest; headers are
joined on ``order_id`` (no skew: an order has a few lines), products on
``product_id`` (one product is on about a tenth of all lines, which adaptive
execution splits as a skewed join, or avoids entirely when the product side
turns out small enough to broadcast).  Each dimension is joined to the
growing fact as a plain scan: without cost statistics Spark estimates a
join's size as the product of its inputs, so a dimension pre-joined to other
dimensions would look huge and could make the planner broadcast the fact
instead.  Where the fact aggregates, lines are
first pre-aggregated to the product (or product-day) level, so the skewed
product join sees one row per product instead of every line.  Only the fixed
reference lists (categories, employees, shippers) and the calendar are
broadcast by hint; their size does not grow with the orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.money import to_money
from starmart.operators.keys import with_row_keys
from starmart.sources.staging import date_literal

TAX_RATE = Decimal("0.1")

FACT_SALES_COLUMNS = (
    "date_id",
    "customer_id",
    "product_id",
    "employee_id",
    "category_id",
    "shipper_id",
    "supplier_id",
    "quantity_sold",
    "unit_price",
    "discount",
    "total_amount",
    "tax_amount",
)


def _gross():
    """Line value: the line's own price times quantity, discount ignored."""
    return F.col("unit_price") * F.col("quantity")


def _keyed(df: DataFrame, name: str, keyed: bool) -> DataFrame:
    return with_row_keys(df, name) if keyed else df


def _dated(orders: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Orders with a ``date_id``; orders whose date is NULL or not in the calendar drop."""
    dated = orders.where(F.col("order_date").isNotNull())
    if calendar is None:
        return dated.withColumn("date_id", date_key("order_date"))
    days = F.broadcast(calendar.select("date_id", F.col("date").alias("order_date")))
    return dated.join(days, "order_date")


def fact_supplier_snapshot(
    lines: DataFrame, products: DataFrame, as_of: dt.date | str, keyed: bool = True
) -> DataFrame:
    """Per supplier of the line's product: summed line value and distinct products.

    Order headers are not read, so lines without a header count.  Lines of an
    unknown product drop; a NULL supplier id is one group and orphan supplier
    ids are kept.  ``purchase_date`` is the run date ``as_of`` on every row.
    Lines are summed per product before the product join, so the join and
    the supplier aggregate see one row per product.
    """
    per_product = lines.groupBy("product_id").agg(F.sum(_gross()).alias("gross"))
    joined = per_product.join(products.select("product_id", "supplier_id"), "product_id")
    fact = joined.groupBy("supplier_id").agg(
        F.sum("gross").cast("decimal(28,2)").alias("total_purchase_amount"),
        F.count("product_id").cast("int").alias("number_of_products"),
    )
    fact = fact.select(
        "supplier_id",
        "total_purchase_amount",
        date_literal(as_of).alias("purchase_date"),
        "number_of_products",
    )
    return _keyed(fact, "purchase_id", keyed)


def fact_supplier_purchases(
    lines: DataFrame, orders: DataFrame, products: DataFrame, keyed: bool = True
) -> DataFrame:
    """Per (product's supplier, order date): summed line value and distinct products.

    Lines need a header and a known product; discontinued products count.
    NULL supplier ids and NULL order dates are groups of their own.  Lines
    are summed per (product, day) before the product join: the busiest
    product then contributes one row per day, not one per line.
    """
    dated = lines.select("order_id", "product_id", _gross().alias("gross")).join(
        orders.select("order_id", "order_date"), "order_id"
    )
    per_product_day = dated.groupBy("product_id", "order_date").agg(
        F.sum("gross").alias("gross")
    )
    joined = per_product_day.join(products.select("product_id", "supplier_id"), "product_id")
    fact = joined.groupBy("supplier_id", F.col("order_date").alias("purchase_date")).agg(
        F.sum("gross").cast("decimal(28,2)").alias("total_purchase_amount"),
        F.count("product_id").cast("int").alias("number_of_products"),
    )
    return _keyed(fact, "purchase_id", keyed)


def supplier_orphans(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier fact rows whose non-NULL supplier id has no supplier row.

    An anti join on the supplier key: the rows a checked build writes to the
    reject table instead of the fact.
    """
    return fact.where(F.col("supplier_id").isNotNull()).join(
        suppliers.select("supplier_id"), "supplier_id", "left_anti"
    )


def fact_product_sales(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    calendar: DataFrame | None = None,
    keyed: bool = True,
    with_order: bool = False,
) -> DataFrame:
    """One row per line of a known order with a known date and a product in ``products``.

    Pass ``dim_product`` for the active-product fact and the staged products
    for the variant that keeps discontinued products.  ``total_sales`` is
    price times quantity in cents, discount ignored.  ``with_order`` adds
    the order id as a last column, for tables whose orders may be corrected.
    """
    headers = _dated(orders.select("order_id", "order_date"), calendar).select(
        "order_id", "date_id"
    )
    # Only the product's presence matters (the key comes from the line), so
    # the product join is a semi join: a key set, never a row multiplier.
    fact = (
        lines.select("order_id", "product_id", "quantity", "unit_price")
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(headers, "order_id")
        .select(
            "date_id",
            "product_id",
            F.col("quantity").alias("quantity_sold"),
            to_money(_gross()).alias("total_sales"),
            *(["order_id"] if with_order else []),
        )
    )
    return _keyed(fact, "fact_sales_id", keyed)


def fact_customer_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    calendar: DataFrame | None = None,
    keyed: bool = True,
    wide: bool = False,
) -> DataFrame:
    """Per (day, customer): net amount after a rate discount, quantity and orders.

    ``net = price*quantity - price*quantity*discount`` per line, summed
    exactly and rounded once, half up, to cents.  A line with a NULL term adds
    nothing.  ``number_of_transactions`` counts distinct orders.  The stored
    fact has ``decimal(10,2)`` amounts and ``int`` counts; reports that sum it
    further ask for ``wide`` columns, which a busy customer cannot overflow.

    Lines are first summed per order (a partial aggregate on every task),
    so the header join and the final aggregate see one row per order and the
    distinct order count is a plain row count.  Headers are joined to
    customers before that, so the customer join (where one customer places a
    few percent of orders) runs on headers only.
    """
    headers = _dated(orders.select("order_id", "customer_id", "order_date"), calendar)
    headers = headers.join(customers.select("customer_id"), "customer_id").select(
        "order_id", "customer_id", "date_id"
    )
    # gross * (1 - discount) equals gross - gross * discount exactly, with one multiply.
    net = _gross() * (F.lit(1) - F.col("discount"))
    per_order = lines.groupBy("order_id").agg(
        F.sum(net).alias("net"), F.sum("quantity").alias("quantity")
    )
    joined = per_order.join(headers, "order_id")
    count = "bigint" if wide else "int"
    fact = joined.groupBy("date_id", "customer_id").agg(
        to_money(F.sum("net"), 28 if wide else 10).alias("total_amount"),
        F.sum("quantity").cast(count).alias("total_quantity"),
        F.count(F.lit(1)).cast(count).alias("number_of_transactions"),
    )
    return _keyed(fact, "fact_customer_sales_id", keyed)


def _sales_headers(orders, customers, employees, shippers, calendar) -> DataFrame:
    """Order side of the sales fact: one row per order of a known customer.

    Employee, shipper and date keys come from their dimensions (NULL when
    unmatched), never from the order itself.
    """
    headers = orders.select("order_id", "customer_id", "employee_id", "ship_via", "order_date")
    headers = headers.join(customers.select("customer_id"), "customer_id")
    staff = F.broadcast(employees.select(F.col("employee_id").alias("dim_employee_id")))
    ships = F.broadcast(shippers.select("shipper_id"))
    headers = headers.join(staff, headers.employee_id == staff.dim_employee_id, "left")
    headers = headers.join(ships, headers.ship_via == ships.shipper_id, "left")
    if calendar is None:
        date_id = date_key("order_date")
    else:
        days = F.broadcast(calendar.select("date_id", F.col("date").alias("day")))
        headers = headers.join(days, headers.order_date == days.day, "left")
        date_id = F.col("date_id")
    return headers.select(
        "order_id",
        date_id.alias("date_id"),
        "customer_id",
        F.col("dim_employee_id").alias("employee_id"),
        "shipper_id",
    )


def _with_known_supplier(products: DataFrame, suppliers: DataFrame | None) -> DataFrame:
    """``products`` with a NULL supplier_id where it matches no supplier.

    A semi and an anti join, unlike an outer join, keep Spark's estimate of
    the result at the size of the products, so it still joins them to the
    lines and not the other way round.
    """
    unknown = F.lit(None).cast(products.schema["supplier_id"].dataType)
    if suppliers is None:
        return products.withColumn("supplier_id", unknown)
    known = suppliers.select("supplier_id")
    others = products.join(known, "supplier_id", "left_anti").withColumn("supplier_id", unknown)
    return products.join(known, "supplier_id", "left_semi").unionByName(others)


def fact_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    dim_product: DataFrame,
    employees: DataFrame,
    categories: DataFrame,
    shippers: DataFrame,
    suppliers: DataFrame | None,
    calendar: DataFrame | None = None,
    tax_rate: Decimal = TAX_RATE,
    rate_discount: bool = False,
    keyed: bool = True,
    with_order: bool = False,
) -> DataFrame:
    """One row per line of a known order, a known customer and an active product.

    Seven dimension keys, quantity, price, discount, total and tax.  By
    default the discount is an amount of money: it is rounded to cents and
    subtracted from the line value, and the tax is ``tax_rate`` times the
    line value less the exact six-place discount, rounded to cents.  With
    ``rate_discount=True`` the discount stays a rate, the total is the line
    value times ``1 - discount`` and the tax is ``tax_rate`` times the total.

    Suppliers are matched to products before any line is joined.  Without
    ``suppliers`` the supplier key is NULL, for reports that do not use it.
    ``with_order`` adds the order id as a last column, for tables whose orders
    may be corrected.
    """
    headers = _sales_headers(orders, customers, employees, shippers, calendar)
    products = _with_known_supplier(dim_product, suppliers).select(
        "product_id", F.col("category_id").alias("product_category_id"), "supplier_id"
    )
    cats = F.broadcast(categories.select("category_id"))
    rows = (
        lines.select("order_id", "product_id", "quantity", "unit_price", "discount")
        .join(products, "product_id")
        .join(cats, F.col("product_category_id") == cats.category_id, "left")
        .join(headers, "order_id")
    )
    gross = F.col("quantity") * F.col("unit_price")
    rate = F.lit(tax_rate)
    if rate_discount:
        total = to_money(gross * (F.lit(1) - F.col("discount")))
        measures = [
            F.col("discount").alias("discount"),
            total.alias("total_amount"),
            to_money(total * rate).alias("tax_amount"),
        ]
    else:
        cents = to_money("discount")
        measures = [
            cents.alias("discount"),
            (gross - cents).cast("decimal(10,2)").alias("total_amount"),
            to_money((gross - F.col("discount")) * rate).alias("tax_amount"),
        ]
    fact = rows.select(
        *FACT_SALES_COLUMNS[:7],
        F.col("quantity").alias("quantity_sold"),
        "unit_price",
        *measures,
        *(["order_id"] if with_order else []),
    )
    return _keyed(fact, "sales_id", keyed)


def generated_total(lines: DataFrame) -> DataFrame:
    """The sales fact's stored line total, computed from each line's own values.

    ``discount`` is rounded half up to cents and subtracted as an amount:
    ``total_amount = quantity * unit_price - discount``.  Any NULL operand
    gives a NULL total.  Works on the raw float discount or the staged rate.
    """
    cents = to_money(F.col("discount").cast("decimal(7,6)"))
    return lines.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        cents.alias("discount"),
        (F.col("quantity") * F.col("unit_price") - cents).cast("decimal(10,2)").alias("total_amount"),
    )


# Reference SQL (DuckDB) for the fact rows, without surrogate keys, over the
# source tables registered as views under their own names.  Tests compare the
# builders with these statements; reports' reference SQL builds on them.

STAGED_DISCOUNT_SQL = "CAST(l.discount AS DECIMAL(7,6))"

DATE_KEY_SQL = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"

FACT_SUPPLIER_SNAPSHOT_SQL = """
SELECT p.supplier_id,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(28,2)) AS total_purchase_amount,
       DATE '2026-01-01' AS purchase_date,
       CAST(COUNT(DISTINCT l.product_id) AS INTEGER) AS number_of_products
FROM order_details l JOIN products p ON l.product_id = p.product_id
GROUP BY p.supplier_id
"""

FACT_SUPPLIER_PURCHASES_SQL = """
SELECT p.supplier_id, h.order_date AS purchase_date,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(28,2)) AS total_purchase_amount,
       CAST(COUNT(DISTINCT l.product_id) AS INTEGER) AS number_of_products
FROM order_details l
JOIN order_headers h ON l.order_id = h.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY p.supplier_id, h.order_date
"""

SUPPLIER_PURCHASE_ORPHANS_SQL = f"""
SELECT * FROM ({FACT_SUPPLIER_PURCHASES_SQL}) f
WHERE f.supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = f.supplier_id)
"""

_PRODUCT_SALES_SQL = """
SELECT {date_key} AS date_id, l.product_id, l.quantity AS quantity_sold,
       CAST(l.unit_price * l.quantity AS DECIMAL(10,2)) AS total_sales
FROM order_details l
JOIN order_headers h ON l.order_id = h.order_id
JOIN products p ON l.product_id = p.product_id
WHERE h.order_date IS NOT NULL {active}
"""

FACT_PRODUCT_SALES_SQL = _PRODUCT_SALES_SQL.format(
    date_key=DATE_KEY_SQL.format(d="h.order_date"), active="AND p.discontinued = false"
)

FACT_PRODUCT_SALES_ALL_SQL = _PRODUCT_SALES_SQL.format(
    date_key=DATE_KEY_SQL.format(d="h.order_date"), active=""
)

FACT_CUSTOMER_SALES_SQL = f"""
SELECT {DATE_KEY_SQL.format(d="h.order_date")} AS date_id, h.customer_id,
       CAST(round(SUM(l.unit_price * l.quantity
                      - l.unit_price * l.quantity * {STAGED_DISCOUNT_SQL}), 2) AS DECIMAL(10,2))
           AS total_amount,
       CAST(SUM(l.quantity) AS INTEGER) AS total_quantity,
       CAST(COUNT(DISTINCT l.order_id) AS INTEGER) AS number_of_transactions
FROM order_details l
JOIN order_headers h ON l.order_id = h.order_id
JOIN customers c ON h.customer_id = c.customer_id
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2
"""

_SALES_SQL = """
SELECT CASE WHEN h.order_date IS NOT NULL THEN {date_key} END AS date_id,
       c.customer_id, p.product_id, e.employee_id, cat.category_id, s.shipper_id,
       sup.supplier_id, l.quantity AS quantity_sold, l.unit_price,
       {measures}
FROM order_details l
JOIN order_headers h ON l.order_id = h.order_id
JOIN customers c ON h.customer_id = c.customer_id
JOIN products p ON l.product_id = p.product_id AND p.discontinued = false
LEFT JOIN employees e ON h.employee_id = e.employee_id
LEFT JOIN categories cat ON p.category_id = cat.category_id
LEFT JOIN shippers s ON h.ship_via = s.shipper_id
LEFT JOIN suppliers sup ON p.supplier_id = sup.supplier_id
"""

_CENTS_SQL = f"CAST(round({STAGED_DISCOUNT_SQL}, 2) AS DECIMAL(10,2))"

FACT_SALES_SQL = _SALES_SQL.format(
    date_key=DATE_KEY_SQL.format(d="h.order_date"),
    measures=f"""{_CENTS_SQL} AS discount,
       CAST(l.quantity * l.unit_price - {_CENTS_SQL} AS DECIMAL(10,2)) AS total_amount,
       CAST(round((l.quantity * l.unit_price - {STAGED_DISCOUNT_SQL}) * 0.1, 2)
            AS DECIMAL(10,2)) AS tax_amount""",
)

_RATE_TOTAL_SQL = (
    f"CAST(round(l.quantity * l.unit_price * (1 - {STAGED_DISCOUNT_SQL}), 2) AS DECIMAL(10,2))"
)

FACT_SALES_RATE_DISCOUNT_SQL = _SALES_SQL.format(
    date_key=DATE_KEY_SQL.format(d="h.order_date"),
    measures=f"""{STAGED_DISCOUNT_SQL} AS discount,
       {_RATE_TOTAL_SQL} AS total_amount,
       CAST(round({_RATE_TOTAL_SQL} * 0.1, 2) AS DECIMAL(10,2)) AS tax_amount""",
)

GENERATED_COLUMNS_SQL = f"""
SELECT l.order_id, l.product_id, l.quantity, l.unit_price, {_CENTS_SQL} AS discount,
       CAST(l.quantity * l.unit_price - {_CENTS_SQL} AS DECIMAL(10,2)) AS total_amount
FROM order_details l
"""
