"""What became of every raw order line and its value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.config import DELIVERED
from rupeelens.functions.numeric import money
from rupeelens.operators.model import STAR_SQL, clean_items, clean_orders, price_lines, repair_items
from rupeelens.sqltext import money as _m

#: In the order in which a line is asked for them.
OUTCOMES = (
    "repeated_row", "unknown_order", "unknown_product", "returned", "cancelled", "other_status", "unknown_customer", "reported",
)


def _valued(items: DataFrame) -> DataFrame:
    return price_lines(items.withColumn("cost_price", F.lit(0))).drop("cost_amount", "profit_amount")


def revenue_reconciliation(items_raw: DataFrame, orders_raw: DataFrame, products_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Lines and value by outcome, from the raw export to the revenue that the dashboard reports.

    The lines add up to all raw rows. ``unknown_customer`` and ``reported``
    together are the revenue of the sales reports, ``reported`` alone that of the
    dashboard. Outcomes without lines show zeros.

    Repeated rows are what all rows hold beyond the kept ones, so they need no
    marking. Delivered lines are summed by customer before the customer table is
    joined.
    """
    orders = clean_orders(orders_raw).select("order_id", "customer_id", "order_status", F.lit(True).alias("has_order"))
    products = products_raw.select("product_id").distinct().withColumn("has_product", F.lit(True))
    status = F.col("order_status")
    outcome = (
        F.when(F.col("has_order").isNull(), "unknown_order")
        .when(F.col("has_product").isNull(), "unknown_product")
        .when(status == "Returned", "returned")
        .when(status == "Cancelled", "cancelled")
        .when(status == DELIVERED, "reported")
        .otherwise("other_status")
    )
    sums = [F.sum("lines").alias("lines"), F.sum("amount").alias("amount")]
    kept = (
        _valued(clean_items(items_raw))
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("outcome", F.when(F.col("outcome") == "reported", F.col("customer_id")).alias("customer_id"))
        .agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("amount"))
    )
    known = customers_raw.select("customer_id").distinct().withColumn("known", F.lit(True))
    reported = kept.where("outcome = 'reported'").join(known, "customer_id", "left").withColumn(
        "outcome", F.when(F.col("known"), "reported").otherwise("unknown_customer")
    )
    counted = kept.where("outcome <> 'reported'").unionByName(reported.drop("known")).groupBy("outcome").agg(*sums)
    beyond = F.struct(F.lit("repeated_row").alias("outcome"), (-F.col("lines")).alias("lines"), (-F.col("amount")).alias("amount"))
    both = counted.select(F.explode(F.array(F.struct("outcome", "lines", "amount"), beyond)).alias("o")).select("o.*")
    rows = _valued(repair_items(items_raw)).agg(
        F.lit("repeated_row").alias("outcome"), F.count("*").alias("lines"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("amount")
    )
    none = items_raw.sparkSession.createDataFrame([(o, 0, 0) for o in OUTCOMES], "outcome string, lines long, amount int")
    total = both.unionByName(rows).unionByName(none).groupBy("outcome").agg(*sums)
    return total.select("outcome", "lines", money(F.col("amount")).alias("amount"))


# --- reference SQL (DuckDB, over the raw tables) --------------------------

_VALUE = "CAST(round(abs(quantity) * unit_price_at_sale * (1 - coalesce(discount_pct, 0) * 0.01), 2) AS DECIMAL(18,2))"

REVENUE_RECONCILIATION_SQL = STAR_SQL + f""",
judged AS (
  SELECT CASE WHEN i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM orders_one) THEN 'unknown_order'
              WHEN i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products_one) THEN 'unknown_product'
              WHEN o.order_status = 'Returned' THEN 'returned' WHEN o.order_status = 'Cancelled' THEN 'cancelled'
              WHEN o.order_status IS DISTINCT FROM 'Delivered' THEN 'other_status'
              WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM customers_raw) THEN 'unknown_customer'
              ELSE 'reported' END AS outcome, {_VALUE} AS amount
  FROM items_one i LEFT JOIN orders_one o ON i.order_id = o.order_id),
every AS (
  SELECT outcome, 1 AS lines, amount FROM judged
  UNION ALL SELECT 'repeated_row', -1, -amount FROM judged
  UNION ALL SELECT 'repeated_row', 1, {_VALUE} FROM order_items_raw
  UNION ALL SELECT unnest({list(OUTCOMES)}), 0, 0)
SELECT outcome, CAST(sum(lines) AS BIGINT) AS lines, {_m('sum(amount)')} AS amount FROM every GROUP BY 1"""
