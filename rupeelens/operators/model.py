"""Dimensional model: the star schema built from the raw exports.

One fact at order-line grain and four dimensions (customers, products,
calendar, channels). Every builder takes raw DataFrames and returns a
DataFrame with the fixed star schema; nothing is collected to the driver.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.config import AS_OF, CHANNELS, FESTIVE_MONTHS, UNKNOWN
from rupeelens.functions.dates import parse_iso_date
from rupeelens.functions.numeric import round_money
from rupeelens.operators.cleaning import (
    blank_to_null,
    dedup_by_key,
    fill_missing,
    least_rows,
    normalize_name,
    repair_quantity,
    standardize_channel,
)
from rupeelens.functions.text import strip_space
from rupeelens.operators.ranking import global_rank
from rupeelens.schemas import AMOUNT, DIM_CHANNEL, FACT_LINE_COLUMNS, MONEY, PERCENT


def dim_customers(customers_raw: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Customer dimension: one repaired row per customer_id.

    Names and gender are stripped and title-cased, an empty email becomes
    null, missing city, state or region each become ``Unknown``, age is the
    as-of year minus the birth year and tenure counts days from signup to the
    as-of date (negative for later signups).
    """
    c = customers_raw
    first = normalize_name(F.col("first_name"))
    last = normalize_name(F.col("last_name"))
    signup = parse_iso_date(F.col("signup_date"))
    repaired = c.select(
        F.col("customer_id"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        blank_to_null(F.col("email")).alias("email"),
        normalize_name(F.col("gender")).alias("gender"),
        (F.lit(as_of.year) - F.col("birth_year")).cast("int").alias("age"),
        fill_missing(F.col("city"), UNKNOWN).alias("city"),
        fill_missing(F.col("state"), UNKNOWN).alias("state"),
        fill_missing(F.col("region"), UNKNOWN).alias("region"),
        signup.alias("signup_date"),
        F.datediff(F.lit(as_of), signup).cast("int").alias("tenure_days"),
    )
    return dedup_by_key(repaired, ["customer_id"])


def dim_products(products_raw: DataFrame) -> DataFrame:
    """Product dimension: one row per product_id, name stripped, launch date parsed."""
    one = dedup_by_key(products_raw, ["product_id"])
    return one.select(
        "product_id",
        strip_space(F.col("product_name")).alias("product_name"),
        "category",
        "sub_category",
        "brand",
        F.col("unit_price").cast(MONEY),
        F.col("cost_price").cast(MONEY),
        parse_iso_date(F.col("launch_date")).alias("launch_date"),
    )


def clean_orders(orders_raw: DataFrame) -> DataFrame:
    """Order headers: one row per order_id, date parsed, channel standardised."""
    one = dedup_by_key(orders_raw, ["order_id"])
    return one.select(
        "order_id",
        "customer_id",
        parse_iso_date(F.col("order_date")).alias("order_date"),
        standardize_channel(F.col("channel")).alias("channel"),
        "payment_method",
        "order_status",
        F.col("shipping_cost").cast(MONEY),
    )


def clean_items(items_raw: DataFrame) -> DataFrame:
    """Order lines: one row per order_item_id, quantity made positive, missing discount 0."""
    return repair_items(dedup_by_key(items_raw, ["order_item_id"]))


def repair_items(items_raw: DataFrame, *others: str) -> DataFrame:
    """The repairs of :func:`clean_items` on every row, repeated ones included; columns ``others`` are kept as they are."""
    return items_raw.select(
        "order_item_id",
        "order_id",
        "product_id",
        repair_quantity(F.col("quantity")).cast("int").alias("quantity"),
        F.coalesce(F.col("discount_pct"), F.lit(Decimal("0.00"))).cast(PERCENT).alias("discount_pct"),
        F.col("unit_price_at_sale").cast(MONEY).alias("unit_price"),
        *others,
    )


def price_lines(lines: DataFrame) -> DataFrame:
    """Add sales, cost and profit amounts to lines carrying quantity, prices and discount.

    ``sales = quantity x unit_price x (1 - discount_pct/100)`` and
    ``cost = quantity x cost_price``, each rounded half up to paise in
    decimal; ``profit = sales - cost``.
    """
    qty = F.col("quantity")
    keep = F.lit(1) - F.col("discount_pct") * F.lit(Decimal("0.01"))
    sales = round_money(qty * F.col("unit_price") * keep)
    cost = round_money(qty * F.col("cost_price"))
    return lines.withColumn("sales_amount", sales).withColumn("cost_amount", cost).withColumn(
        "profit_amount", (F.col("sales_amount") - F.col("cost_amount")).cast(AMOUNT)
    )


def fact_lines(items_raw: DataFrame, orders_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """The sales fact without its surrogate key, one row per valid order line.

    Lines whose order or product does not exist (exact id match) drop out;
    ``orphan_lines`` keeps them. The catalogue is small and shared by all
    orders, so Spark broadcasts it when its size is under the join threshold;
    the line-to-order join is a shuffle join on order_id.
    """
    items = clean_items(items_raw)
    orders = clean_orders(orders_raw)
    costs = dedup_by_key(products_raw, ["product_id"]).select("product_id", F.col("cost_price").cast(MONEY))
    joined = items.join(orders, "order_id").join(costs, "product_id")
    return price_lines(joined).select(*FACT_LINE_COLUMNS)


def add_fact_id(lines: DataFrame) -> DataFrame:
    """Number fact lines 1..N in ascending order_item_id text order as ``fact_id``."""
    ranked = global_rank(lines, ["order_item_id"], out="fact_id")
    return ranked.select("fact_id", *FACT_LINE_COLUMNS)


def fact_sales(items_raw: DataFrame, orders_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """The line-grain sales fact with its gapless surrogate key: :func:`fact_lines`, numbered.

    Numbering deals the lines out by ranges of their id, so repeated ones meet
    there and need no pass of their own. Until then lines without a known order
    or product stay in, since such a line may be the one that is kept of its id.
    """
    orders = clean_orders(orders_raw).withColumn("_ordered", F.lit(True))
    costs = dedup_by_key(products_raw, ["product_id"]).select("product_id", F.col("cost_price").cast(MONEY), F.lit(True).alias("_sold"))
    joined = items_raw.join(orders, "order_id", "left").join(costs, "product_id", "left")
    added = [c for c in joined.columns if c not in items_raw.columns]

    def valid(lines: DataFrame) -> DataFrame:
        one = least_rows(lines, ["order_item_id"], [c for c in items_raw.columns if c != "order_item_id"])
        return price_lines(repair_items(one.where("_ordered AND _sold"), *added)).select(*FACT_LINE_COLUMNS)

    return global_rank(joined, ["order_item_id"], out="fact_id", within=valid).select("fact_id", *FACT_LINE_COLUMNS)


def delivered(fact: DataFrame, status: str = "Delivered") -> DataFrame:
    """Lines whose order_status is exactly ``status`` (case and spaces count)."""
    return fact.where(F.col("order_status") == F.lit(status))


def dim_date(fact: DataFrame) -> DataFrame:
    """Calendar dimension: every day from the first to the last order date of ``fact``."""
    bounds = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
    d = F.col("date_id")
    return days.select(
        d,
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.month(d).isin(list(FESTIVE_MONTHS)).alias("is_festive_season"),
    )


def dim_channel(spark: SparkSession, channels=CHANNELS) -> DataFrame:
    """Channel lookup: ids 1..n for the configured channel names."""
    return spark.createDataFrame([(i + 1, name) for i, name in enumerate(channels)], DIM_CHANNEL)


def sales_enriched(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines with product and customer attributes; unknown customers drop out.

    The catalogue joins by broadcast, the customers by a shuffle join. Spark's
    adaptive skew join splits the lines of a customer who holds a large share
    of them over many tasks, however many such customers there are.
    """
    prod = products.select("product_id", "product_name", "category", "sub_category", "brand")
    cust = customers.select("customer_id", "full_name", "gender", "age", "city", "state", "region")
    cols = list(fact.columns) + [
        "product_name", "category", "sub_category", "brand",
        "full_name", "gender", "age", "city", "state", "region",
    ]
    with_product = fact.join(prod, "product_id")
    return with_product.join(cust, "customer_id").select(*cols)


def sums_by_customer(fact: DataFrame, products: DataFrame, customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``fact`` summed per customer and ``keys`` (columns of the fact or the catalogue), for known customers.

    The amounts keep the names of the fact's columns, so that a report can
    add them up as it would add up lines.
    """
    with_product = fact.join(products.select("product_id", "product_name", "category"), "product_id")
    sums = with_product.groupBy("customer_id", *keys).agg(*(F.sum(c).alias(c) for c in ("quantity", "sales_amount", "profit_amount")))
    return sums.join(customers.select("customer_id", "region"), "customer_id")


def orphan_lines(items_raw: DataFrame, orders_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Raw order lines whose order or product does not exist, with the reason.

    One row per distinct order_item_id, copied without repair; the reason is
    ``unknown_order`` when the order is missing, otherwise ``unknown_product``.
    """
    items = dedup_by_key(items_raw, ["order_item_id"])
    order_ids = orders_raw.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_ids = products_raw.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    flagged = items.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    return flagged.where(F.col("_has_order").isNull() | F.col("_has_product").isNull()).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "discount_pct",
        "unit_price_at_sale",
        F.when(F.col("_has_order").isNull(), F.lit("unknown_order")).otherwise(F.lit("unknown_product")).alias(
            "reason"
        ),
    )


# --- reference SQL ---------------------------------------------------------
# The star schema restated in DuckDB SQL over the raw tables, as common
# table expressions that the reference SQL of every report builds on. Dedup
# keeps the least row per key by the other columns, nulls first, as
# ``dedup_by_key`` does.


def _dedup_sql(table: str, key: str, others: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in others)
    cols = ", ".join([key, *others])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


def _star_sql() -> str:
    from rupeelens.sqltext import strip, title

    items = _dedup_sql(
        "order_items_raw", "order_item_id", ["order_id", "product_id", "quantity", "discount_pct", "unit_price_at_sale"]
    )
    orders = _dedup_sql(
        "orders_raw", "order_id", ["customer_id", "order_date", "channel", "payment_method", "order_status", "shipping_cost"]
    )
    products = _dedup_sql(
        "products_raw",
        "product_id",
        ["product_name", "category", "sub_category", "brand", "unit_price", "cost_price", "launch_date"],
    )
    first = title(strip("first_name"))
    last = title(strip("last_name"))
    customer_cols = [
        "full_name", "email", "gender", "age", "city", "state", "region", "signup_date", "tenure_days",
    ]
    fact_cols = (
        "order_item_id, order_id, customer_id, product_id, order_date, channel, payment_method, order_status, "
        "quantity, unit_price, discount_pct, sales_amount, cost_amount, profit_amount, shipping_cost"
    )
    return f"""WITH
items_one AS ({items}),
orders_one AS ({orders}),
products_one AS ({products}),
orders_clean AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, {title(strip("channel"))} AS channel,
         payment_method, order_status, shipping_cost
  FROM orders_one),
priced AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, o.channel, o.payment_method,
         o.order_status, CAST(abs(i.quantity) AS INTEGER) AS quantity, i.unit_price_at_sale AS unit_price,
         CAST(coalesce(i.discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct,
         CAST(round(abs(i.quantity) * i.unit_price_at_sale * (1 - coalesce(i.discount_pct, 0) * 0.01), 2)
              AS DECIMAL(18,2)) AS sales_amount,
         CAST(round(abs(i.quantity) * p.cost_price, 2) AS DECIMAL(18,2)) AS cost_amount,
         o.shipping_cost
  FROM items_one i JOIN orders_clean o ON i.order_id = o.order_id JOIN products_one p ON i.product_id = p.product_id),
fact_lines AS (
  SELECT order_item_id, order_id, customer_id, product_id, order_date, channel, payment_method, order_status,
         quantity, unit_price, discount_pct, sales_amount, cost_amount,
         CAST(sales_amount - cost_amount AS DECIMAL(18,2)) AS profit_amount, shipping_cost
  FROM priced),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY order_item_id) AS BIGINT) AS fact_id, {fact_cols} FROM fact_lines),
delivered AS (SELECT * FROM fact_lines WHERE order_status = 'Delivered'),
customers_repaired AS (
  SELECT customer_id, {first} || ' ' || {last} AS full_name,
         CASE WHEN email = '' THEN NULL ELSE email END AS email,
         {title(strip("gender"))} AS gender, CAST(2026 - birth_year AS INTEGER) AS age,
         coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
         coalesce(region, 'Unknown') AS region, CAST(signup_date AS DATE) AS signup_date,
         CAST(date_diff('day', CAST(signup_date AS DATE), DATE '2026-06-30') AS INTEGER) AS tenure_days
  FROM customers_raw),
dim_customers AS ({_dedup_sql("customers_repaired", "customer_id", customer_cols)}),
dim_products AS (
  SELECT product_id, {strip("product_name")} AS product_name, category, sub_category, brand, unit_price, cost_price,
         CAST(launch_date AS DATE) AS launch_date
  FROM products_one),
enriched AS (
  SELECT f.fact_id, f.order_item_id, f.order_id, f.customer_id, f.product_id, f.order_date, f.channel,
         f.payment_method, f.order_status, f.quantity, f.unit_price, f.discount_pct, f.sales_amount, f.cost_amount,
         f.profit_amount, f.shipping_cost, p.product_name, p.category, p.sub_category, p.brand, c.full_name, c.gender,
         c.age, c.city, c.state, c.region
  FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id JOIN dim_customers c ON f.customer_id = c.customer_id),
enriched_delivered AS (SELECT * FROM enriched WHERE order_status = 'Delivered'),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_id, CAST(dayofmonth(d) AS INTEGER) AS day, dayname(d) AS day_name,
         CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend, month(d) IN (10, 11) AS is_festive_season
  FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM fact_lines)
  WHERE d IS NOT NULL)
"""


# Shared prelude of the reference SQL: the star schema as CTEs.
STAR_SQL = _star_sql()

FACT_SALES_SQL = STAR_SQL + "SELECT * FROM fact_sales"
DIM_CUSTOMERS_SQL = STAR_SQL + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = STAR_SQL + "SELECT * FROM dim_products"
DIM_DATE_SQL = STAR_SQL + "SELECT * FROM dim_date"
SALES_ENRICHED_SQL = STAR_SQL + "SELECT * FROM enriched"
ORPHAN_LINES_SQL = STAR_SQL + """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.discount_pct, i.unit_price_at_sale,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'unknown_product' END AS reason
FROM items_one i
LEFT JOIN (SELECT DISTINCT order_id FROM orders_raw) o ON i.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT product_id FROM products_raw) p ON i.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL"""
FACT_LINES_SQL = STAR_SQL + "SELECT * FROM fact_lines"
