"""A small, made-up wholesaler: every table of the source layout, few rows.

The rows are invented for tests.  Values are chosen so that results are easy
to work out by hand and hit the edge cases: a half cent, segment
boundaries, an unknown employee, a NULL shipper, a discontinued product,
products sharing a name, NULL regions and a month without sales.
"""

import datetime as dt
from decimal import Decimal

from starmart.sources.schemas import SOURCES

D = Decimal


def _rows(name, rows):
    names = SOURCES[name].names
    return [tuple(r.get(n) for n in names) for r in rows]


def tables():
    suppliers = [
        {"supplier_id": 1, "company_name": "Alder Co"},
        {"supplier_id": 2, "company_name": "Birch Co"},
        {"supplier_id": 3, "company_name": "Cedar Co"},
    ]
    categories = [
        {"category_id": 1, "category_name": "Drinks"},
        {"category_id": 2, "category_name": "Grains"},
    ]
    employees = [{"employee_id": 1, "first_name": "Kim", "last_name": "Lane"}]
    shippers = [{"shipper_id": 1}]
    customers = [
        {"customer_id": 1, "company_name": "Ash Ltd", "region": "North", "country": "X"},
        {"customer_id": 2, "company_name": "Elm Ltd", "region": "North", "country": "X"},
        {"customer_id": 3, "company_name": "Fir Ltd", "region": None, "country": "Y"},
        {"customer_id": 4, "company_name": "Oak Ltd", "region": None, "country": "Y"},
        {"customer_id": 5, "company_name": "Yew Ltd", "region": "South", "country": "Y"},
    ]
    products = [
        {"product_id": 1, "product_name": "Tea", "supplier_id": 1, "category_id": 1,
         "unit_price": D("10.00"), "units_in_stock": 9, "discontinued": False},
        {"product_id": 2, "product_name": "Rice", "supplier_id": 1, "category_id": 2,
         "unit_price": D("20.00"), "units_in_stock": 10, "discontinued": False},
        {"product_id": 3, "product_name": "Tea", "supplier_id": 2, "category_id": 1,
         "unit_price": D("5.00"), "units_in_stock": None, "discontinued": False},
        {"product_id": 4, "product_name": "Malt", "supplier_id": 2, "category_id": 2,
         "unit_price": D("8.00"), "units_in_stock": 0, "discontinued": True},
    ]
    orders = []
    lines = []
    for order_id, customer, employee, ship_via, day, product, price, qty, discount in [
        (101, 1, 1, 1, dt.date(2020, 1, 10), 1, D("10.00"), 500, 0.0),
        (102, 1, 1, 1, dt.date(2020, 1, 10), 2, D("20.00"), 250, 0.0),
        (103, 1, 9, None, dt.date(2020, 1, 20), 1, D("0.01"), 1, 0.0),
        (104, 2, 1, 1, dt.date(2020, 2, 5), 2, D("20.00"), 625, 0.2),
        (105, 3, 1, 1, dt.date(2020, 4, 1), 3, D("5.00"), 200, 0.0),
        (105, 3, 1, 1, dt.date(2020, 4, 1), 4, D("8.00"), 500, 0.0),
        (106, 4, 1, 1, dt.date(2020, 4, 1), 1, D("10.10"), 1, 0.15),
    ]:
        if not any(o["order_id"] == order_id for o in orders):
            orders.append({"order_id": order_id, "customer_id": customer, "employee_id": employee,
                           "ship_via": ship_via, "order_date": day})
        lines.append({"order_id": order_id, "product_id": product, "unit_price": price,
                      "quantity": qty, "discount": discount})
    return {
        "suppliers": suppliers,
        "categories": categories,
        "employees": employees,
        "shippers": shippers,
        "customers": customers,
        "products": products,
        "order_headers": orders,
        "order_details": lines,
    }


def write(spark, folder):
    """Write the fixture as one Parquet file per table under ``folder``."""
    for name, rows in tables().items():
        spark.createDataFrame(_rows(name, rows), SOURCES[name].schema).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{folder}/{name}.parquet")
    return folder
