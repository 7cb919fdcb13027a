"""Delivered sales for every mix of month, channel, category and region, with all subtotals.

A reporting tool can import this small table instead of the order lines.
Revenue and profit add up over every dimension; distinct orders and customers
do not, since an order can hold several categories and a customer can buy in
several months and channels. Lines are therefore reduced to one row per order
and category, then to one row per customer and combination. Each of these rows
tells for every level whether it is the customer's first in its group, so that
distinct customers are sums too, and only the few sums per combination are
multiplied by the levels of the cube.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.functions.dates import year_month
from rupeelens.functions.numeric import money
from rupeelens.operators.model import STAR_SQL
from rupeelens.sqltext import money as _m

_PER_CUSTOMER = ["year_month", "channel", "category"]


def _per_customer(delivered: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per customer, month, channel and category.

    ``with_category`` counts the orders that hold the category. ``orders``
    counts every order in one of its categories only, so that it adds up over them.
    """
    lines = delivered.join(products.select("product_id", "category"), "product_id")
    header = ["order_id", "customer_id", year_month(F.col("order_date")).alias("year_month"), "channel"]
    orders = lines.groupBy(*header, "category").agg(F.sum("sales_amount").alias("revenue"), F.sum("profit_amount").alias("profit"))
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    return orders.withColumn("first", place == 1).groupBy("customer_id", *_PER_CUSTOMER).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.count("*").alias("with_category"),
        F.count_if("first").alias("orders"),
    )


def sales_cube(delivered: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, customers, revenue and profit of all 16 levels, over known customers.

    ``level`` names the dimensions that a row is broken down by, such as
    ``year_month,region``; the others are null. A null channel is a value of
    its own. Without delivered lines there are no rows.
    """
    sold = _per_customer(delivered, products).join(customers.select("customer_id", "region"), "customer_id")
    levels = [[d for i, d in enumerate(_PER_CUSTOMER) if bits >> i & 1] for bits in range(8)]
    for n, level in enumerate(levels):
        # Dealt out by customer for the first level, the rows stay where they are for the others.
        rest = [d for d in _PER_CUSTOMER if d not in level]
        first = F.row_number().over(Window.partitionBy("customer_id", *level).orderBy(*rest)) == 1 if rest else F.lit(True)
        sold = sold.withColumn(f"first_{n}", first)
    dimensions = [*_PER_CUSTOMER, "region"]
    amounts = ["revenue", "profit", "with_category", "orders"]
    firsts = [f"first_{n}" for n in range(len(levels))]
    sums = sold.groupBy(*dimensions).agg(*(F.sum(c).alias(c) for c in amounts), *(F.count_if(c).alias(c) for c in firsts))
    # A customer has one region, so everything adds up over regions.
    cube = sums.cube(*dimensions).agg(
        *(F.grouping(d).alias(f"no_{d}") for d in dimensions),
        *(F.sum(c).alias(c) for c in amounts),
        F.array(*(F.sum(c) for c in firsts)).alias("firsts"),
    )
    names = F.concat_ws(",", *(F.when(F.col(f"no_{d}") == 0, F.lit(d)) for d in dimensions))
    place = sum(F.when(F.col(f"no_{d}") == 0, 1 << i).otherwise(0) for i, d in enumerate(_PER_CUSTOMER))
    orders = F.when(F.col("no_category") == 0, F.col("with_category")).otherwise(F.col("orders"))
    return cube.select(
        names.alias("level"), *dimensions, orders.alias("orders"), F.get("firsts", place).alias("customers"),
        money(F.col("revenue")).alias("revenue"), money(F.col("profit")).alias("profit"),
    )


SALES_CUBE_SQL = STAR_SQL + f""",
sold AS (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM enriched_delivered)
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(region) = 0 THEN 'region' END) AS level,
       year_month, channel, category, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       {_m('sum(sales_amount)')} AS revenue, {_m('sum(profit_amount)')} AS profit
FROM sold GROUP BY CUBE (year_month, channel, category, region) HAVING count(*) > 0"""
