"""Fixed schemas of the raw exports and of the star schema.

Raw exports keep ids, dates and labels as text, exactly as the shop's CSV
exports deliver them; money is decimal rupees. The star schema is what the
cleaning produces. Nothing is ever inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)


def _schema(ddl_fields):
    return T.StructType([T.StructField(n, t, True) for n, t in ddl_fields])


CUSTOMERS_RAW = _schema([
    ("customer_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("gender", T.StringType()),
    ("birth_year", T.IntegerType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("region", T.StringType()),
    ("signup_date", T.StringType()),
])

PRODUCTS_RAW = _schema([
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("brand", T.StringType()),
    ("unit_price", MONEY),
    ("cost_price", MONEY),
    ("launch_date", T.StringType()),
])

ORDERS_RAW = _schema([
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.StringType()),
    ("channel", T.StringType()),
    ("payment_method", T.StringType()),
    ("order_status", T.StringType()),
    ("shipping_cost", MONEY),
])

ORDER_ITEMS_RAW = _schema([
    ("order_item_id", T.StringType()),
    ("order_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("discount_pct", PERCENT),
    ("unit_price_at_sale", MONEY),
])

RAW_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "orders_raw": ORDERS_RAW,
    "order_items_raw": ORDER_ITEMS_RAW,
}

DIM_CUSTOMERS = _schema([
    ("customer_id", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("region", T.StringType()),
    ("signup_date", T.DateType()),
    ("tenure_days", T.IntegerType()),
])

DIM_CUSTOMERS_BI = _schema(
    [(f.name, f.dataType) for f in DIM_CUSTOMERS.fields]
    + [
        ("recency_days", T.IntegerType()),
        ("frequency", T.LongType()),
        ("monetary", AMOUNT),
        ("rfm_segment", T.StringType()),
    ]
)

DIM_PRODUCTS = _schema([
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("brand", T.StringType()),
    ("unit_price", MONEY),
    ("cost_price", MONEY),
    ("launch_date", T.DateType()),
])

DIM_DATE = _schema([
    ("date_id", T.DateType()),
    ("day", T.IntegerType()),
    ("day_name", T.StringType()),
    ("month", T.IntegerType()),
    ("month_name", T.StringType()),
    ("quarter", T.IntegerType()),
    ("year", T.IntegerType()),
    ("is_weekend", T.BooleanType()),
    ("is_festive_season", T.BooleanType()),
])

DIM_CHANNEL = _schema([
    ("channel_id", T.IntegerType()),
    ("channel_name", T.StringType()),
])

FACT_LINE_FIELDS = [
    ("order_item_id", T.StringType()),
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("order_date", T.DateType()),
    ("channel", T.StringType()),
    ("payment_method", T.StringType()),
    ("order_status", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", PERCENT),
    ("sales_amount", AMOUNT),
    ("cost_amount", AMOUNT),
    ("profit_amount", AMOUNT),
    ("shipping_cost", MONEY),
]

FACT_LINES = _schema(FACT_LINE_FIELDS)
FACT_SALES = _schema([("fact_id", T.LongType())] + FACT_LINE_FIELDS)

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
FACT_LINE_COLUMNS = [f.name for f in FACT_LINES.fields]

STAR_SCHEMAS = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_date": DIM_DATE,
    "dim_channel": DIM_CHANNEL,
    "fact_sales": FACT_SALES,
}

# The stored fact carries its partition column, the order month as yyyy-MM.
FACT_SALES_STORED = _schema([(f.name, f.dataType) for f in FACT_SALES.fields] + [("order_month", T.StringType())])
