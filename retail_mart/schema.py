"""Table layouts, display names and value rules of the retail star schema.

Every source is conformed to ``STAGING_SCHEMA``; the star tables are
projections of it. The rules here are the constraints a relational load of
the same tables would enforce on write (primary keys, NOT NULL, CHECK and
column widths); in Spark they are evaluated as queries by
``retail_mart.operators.quality``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 4)
FRACTION = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(22, 4)

# The 22 staging columns in the order a typed CSV export supplies them.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", FRACTION),
        T.StructField("profit", MONEY),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# Header labels of the exported sheet, in staging order.
DISPLAY_NAMES = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "year": "Year",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
}

FACT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "postal_code",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment"]
LOCATION_COLUMNS = ["postal_code", "city", "state", "country", "region"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]

# Dimension name -> (key column, attribute columns).
DIMENSIONS = {
    "customers": ("customer_id", CUSTOMER_COLUMNS[1:]),
    "locations": ("postal_code", LOCATION_COLUMNS[1:]),
    "products": ("product_id", PRODUCT_COLUMNS[1:]),
}

# Wide analysis frame: fact joined to its dimensions, in display order.
DENORMALIZED_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]
ANALYSIS_COLUMNS = DENORMALIZED_COLUMNS + ["shipping_days", "profit_margin"]

# Sentinel written for a missing postal code.
POSTAL_CODE_SENTINEL = 99999

# Text columns trimmed of surrounding spaces by the cleaning step.
TRIMMED_COLUMNS = [
    "customer_name",
    "customer_id",
    "product_name",
    "product_id",
    "city",
    "state",
    "country",
]
# Text columns re-cased to title case by the cleaning step.
CATEGORY_COLUMNS = ["category", "sub_category"]
# The de-duplication key of re-exported order lines.
DUPLICATE_KEY = ["order_id", "customer_id", "product_id", "sales"]

# Fact columns that must not be NULL (the three foreign keys may be).
FACT_REQUIRED = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "sales",
    "quantity",
    "discount",
    "profit",
]
# Every column the star schema requires, fact first, then the dimensions.
STAR_REQUIRED = FACT_REQUIRED + [
    "customer_name",
    "segment",
    "city",
    "state",
    "country",
    "region",
    "product_name",
    "category",
    "sub_category",
]

# Declared widths of the text columns, in characters.
TEXT_LIMITS = {
    "order_id": 50,
    "ship_mode": 50,
    "customer_id": 50,
    "customer_name": 150,
    "segment": 50,
    "country": 100,
    "city": 100,
    "state": 100,
    "region": 50,
    "product_id": 50,
    "category": 100,
    "sub_category": 100,
    "product_name": 255,
}
# Exclusive bound on the absolute value of each numeric(p, s) column: 10^(p-s).
NUMERIC_LIMITS = {"sales": 10**8, "profit": 10**8, "discount": 10**3}


def _fields(names):
    by_name = {f.name: f for f in STAGING_SCHEMA.fields}
    return T.StructType([by_name[n] for n in names])


# Typed layouts of the four star tables.
STAR_SCHEMAS = {
    "dim_customers": _fields(CUSTOMER_COLUMNS),
    "dim_locations": _fields(LOCATION_COLUMNS),
    "dim_products": _fields(PRODUCT_COLUMNS),
    "fact_sales": _fields(FACT_COLUMNS),
}
