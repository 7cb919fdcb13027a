"""Delivered sales broken down by payment, calendar season, shipping and discount.

All take delivered fact lines. An order has one date, channel, payment method
and shipping charge, so anything counted per order is first reduced to one row
per order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.functions.dates import year_month
from rupeelens.functions.numeric import money, ratio
from rupeelens.operators.model import STAR_SQL
from rupeelens.sqltext import money as _m, ratio as _ratio


def payment_mix(delivered: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per month and payment method (null is a group)."""
    orders = delivered.groupBy("order_id", year_month(F.col("order_date")).alias("year_month"), "payment_method").agg(
        F.sum("sales_amount").alias("revenue")
    )
    agg = orders.groupBy("year_month", "payment_method").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    return agg.select(
        "year_month",
        "payment_method",
        "orders",
        money(F.col("revenue")).alias("revenue"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    ).orderBy("year_month", "payment_method")


def weekend_festive_sales(delivered: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and revenue on weekends and weekdays, in and out of the festive season.

    Lines are summed per day first, so only days meet the calendar.
    """
    days = (
        delivered.groupBy("order_date", "order_id")
        .agg(F.sum("sales_amount").alias("revenue"))
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    agg = days.join(dim_date, F.col("order_date") == F.col("date_id")).groupBy("is_weekend", "is_festive_season")
    return agg.agg(F.sum("orders").alias("orders"), money(F.sum("revenue")).alias("revenue")).orderBy(
        "is_weekend", "is_festive_season"
    )


def shipping_revenue(delivered: DataFrame) -> DataFrame:
    """Orders and shipping charged per month and channel, each order counted once."""
    orders = delivered.groupBy("order_id", year_month(F.col("order_date")).alias("year_month"), "channel").agg(
        F.max("shipping_cost").alias("shipping")
    )
    agg = orders.groupBy("year_month", "channel").agg(
        F.count("*").alias("orders"), money(F.coalesce(F.sum("shipping"), F.lit(0))).alias("shipping_revenue")
    )
    return agg.orderBy("year_month", "channel")


def discount_depth(delivered: DataFrame, products: DataFrame) -> DataFrame:
    """List-price value, revenue and the difference given away, per month and category.

    Lines are summed per month and product before the catalogue join.
    """
    sold = delivered.groupBy(year_month(F.col("order_date")).alias("year_month"), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue")
    )
    listed = sold.join(products.select("product_id", "category", F.col("unit_price").alias("list_price")), "product_id")
    agg = listed.groupBy("year_month", "category").agg(
        money(F.sum(F.col("units") * F.col("list_price"))).alias("list_amount"), money(F.sum("revenue")).alias("revenue")
    )
    return agg.withColumn("discount_amount", money(F.col("list_amount") - F.col("revenue"))).orderBy("year_month", "category")


# --- reference SQL (DuckDB, over the raw tables) --------------------------

PAYMENT_MIX_SQL = STAR_SQL + f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, payment_method, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {_m('sum(sales_amount)')} AS revenue, {_ratio('sum(sales_amount)', 'count(DISTINCT order_id)')} AS avg_order_value
FROM delivered GROUP BY 1, 2"""

WEEKEND_FESTIVE_SALES_SQL = STAR_SQL + f"""
SELECT t.is_weekend, t.is_festive_season, CAST(count(DISTINCT d.order_id) AS BIGINT) AS orders,
       {_m('sum(d.sales_amount)')} AS revenue
FROM delivered d JOIN dim_date t ON d.order_date = t.date_id GROUP BY 1, 2"""

SHIPPING_REVENUE_SQL = STAR_SQL + f""",
per_order AS (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS year_month, channel, shipping_cost FROM delivered)
SELECT year_month, channel, CAST(count(*) AS BIGINT) AS orders, {_m('coalesce(sum(shipping_cost), 0)')} AS shipping_revenue
FROM per_order GROUP BY 1, 2"""

DISCOUNT_DEPTH_SQL = STAR_SQL + f"""
SELECT strftime(d.order_date, '%Y-%m') AS year_month, p.category, {_m('sum(d.quantity * p.unit_price)')} AS list_amount,
       {_m('sum(d.sales_amount)')} AS revenue, {_m('sum(d.quantity * p.unit_price) - sum(d.sales_amount)')} AS discount_amount
FROM delivered d JOIN dim_products p ON d.product_id = p.product_id GROUP BY 1, 2"""
