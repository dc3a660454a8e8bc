"""Declared schemas of the source extracts and of the mart tables.

A :class:`TableSpec` holds the column names and Spark types of a table, its
primary key and the declared length limits of its text columns.  Readers use
the types to read a source without inference; validation jobs use the keys and
limits; staging uses the column order.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Columns, primary key and text length limits of one table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    def with_type(self, column: str, declared: T.DataType) -> TableSpec:
        """The same table with another type for one column."""
        return replace(self, columns=tuple((n, declared if n == column else t) for n, t in self.columns))


LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
FLOAT = T.FloatType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(7, 6)
TS = T.TimestampNTZType()

# Declared length limits of the contact and address columns shared by the
# supplier and customer extracts (characters).
CONTACT_LENGTHS = {
    "company_name": 40,
    "contact_name": 30,
    "contact_title": 30,
    "address": 60,
    "city": 15,
    "region": 15,
    "postal_code": 10,
    "country": 15,
    "phone": 24,
    "fax": 24,
}

_CONTACT_COLUMNS = (
    ("company_name", STR),
    ("contact_name", STR),
    ("contact_title", STR),
    ("address", STR),
    ("city", STR),
    ("region", STR),
    ("postal_code", STR),
    ("country", STR),
    ("phone", STR),
    ("fax", STR),
)

SUPPLIERS = TableSpec(
    "suppliers",
    (("supplier_id", LONG),) + _CONTACT_COLUMNS + (("home_page", STR),),
    key=("supplier_id",),
    lengths=dict(CONTACT_LENGTHS),
)

CUSTOMERS = TableSpec(
    "customers",
    (("customer_id", LONG),) + _CONTACT_COLUMNS,
    key=("customer_id",),
    lengths=dict(CONTACT_LENGTHS),
)

PRODUCTS = TableSpec(
    "products",
    (
        ("product_id", LONG),
        ("product_name", STR),
        ("supplier_id", LONG),
        ("category_id", LONG),
        ("quantity_per_unit", STR),
        ("unit_price", MONEY),
        ("units_in_stock", INT),
        ("units_on_order", INT),
        ("reorder_level", INT),
        ("discontinued", BOOL),
    ),
    key=("product_id",),
    lengths={"product_name": 40, "quantity_per_unit": 20},
)

ORDER_DETAILS = TableSpec(
    "order_details",
    (
        ("order_id", LONG),
        ("product_id", LONG),
        ("unit_price", MONEY),
        ("quantity", INT),
        ("discount", FLOAT),
    ),
    key=("order_id", "product_id"),
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    (
        ("order_id", LONG),
        ("customer_id", LONG),
        ("employee_id", LONG),
        ("order_date", DATE),
        ("required_date", DATE),
        ("shipped_date", DATE),
        ("ship_via", LONG),
        ("freight", MONEY),
        ("ship_name", STR),
        ("ship_address", STR),
        ("ship_city", STR),
        ("ship_region", STR),
        ("ship_postal_code", STR),
        ("ship_country", STR),
    ),
    key=("order_id",),
    lengths={
        "ship_name": 40,
        "ship_address": 60,
        "ship_city": 15,
        "ship_region": 15,
        "ship_postal_code": 10,
        "ship_country": 15,
    },
)

CATEGORIES = TableSpec(
    "categories",
    (("category_id", LONG), ("category_name", STR), ("description", STR)),
    key=("category_id",),
    lengths={"category_name": 15},
)

EMPLOYEES = TableSpec(
    "employees",
    (
        ("employee_id", LONG),
        ("last_name", STR),
        ("first_name", STR),
        ("title", STR),
        ("hire_date", DATE),
    ),
    key=("employee_id",),
)

SHIPPERS = TableSpec(
    "shippers",
    (("shipper_id", LONG), ("company_name", STR), ("phone", STR)),
    key=("shipper_id",),
)

# The sources of an order system whose customers have text keys, such as ALFKI; they compare exactly.
TEXT_CUSTOMER_KEYS = {spec.name: spec.with_type("customer_id", STR) for spec in (CUSTOMERS, ORDER_HEADERS)}

# Which order headers each extract from the order system delivered; deliveries may overlap.
ORDER_EXTRACTS = TableSpec(
    "order_extracts", (("order_id", LONG), ("batch_id", LONG), ("entered_on", DATE))
)

SOURCES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        CATEGORIES,
        EMPLOYEES,
        SHIPPERS,
        SUPPLIERS,
        CUSTOMERS,
        PRODUCTS,
        ORDER_HEADERS,
        ORDER_DETAILS,
    )
}

# Sources that are staged, with the staging table each one becomes.
STAGED_SOURCES = {
    "suppliers": "staging_suppliers",
    "products": "staging_products",
    "order_details": "staging_order_details",
    "order_headers": "staging_orders",
    "categories": "staging_categories",
    "customers": "staging_customers",
}

# Staging overrides a source type for these columns: the float discount is
# kept as an exact six-place rate so that sums do not depend on partitioning.
STAGED_TYPES = {("order_details", "discount"): RATE}

# Numeric range of the product dimension's stock column (smallint).
SMALLINT_RANGE = (-32768, 32767)
