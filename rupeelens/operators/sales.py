"""The sales query library: trends, products, channels, regions and returns.

Each function takes already-filtered fact lines (``delivered`` lines unless
stated) so that a caller can slice the fact first. Money is summed in
decimal; ratios come from the exact sums. An order has one date, channel,
status and customer, so "orders" always means distinct order ids.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.config import RETURNED
from rupeelens.functions.dates import year_month
from rupeelens.functions.numeric import money, ratio, ratio_pct
from rupeelens.operators.model import STAR_SQL
from rupeelens.sqltext import money as _m, pct as _pct, ratio as _ratio


def monthly_trend(delivered: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per ``yyyy-MM`` month, in month order."""
    agg = delivered.groupBy(year_month(F.col("order_date")).alias("year_month")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("sales_amount").alias("revenue"),
        F.sum("profit_amount").alias("profit"),
    )
    return agg.select(
        "year_month",
        F.col("orders").cast("long"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("profit")).alias("profit"),
        ratio_pct(F.col("profit"), F.col("revenue")).alias("profit_margin_pct"),
    ).orderBy("year_month")


def yoy_growth(delivered: DataFrame) -> DataFrame:
    """Yearly revenue against the previous year present in the data.

    The comparison is with the row before in year order (the nearest earlier
    year that has sales), and partial years are compared as they are. The
    window runs over one row per year, so it needs no partitioning.
    """
    yearly = delivered.groupBy(F.date_format("order_date", "yyyy").alias("yr")).agg(
        F.sum("sales_amount").alias("revenue")
    )
    prev = F.lag("revenue").over(Window.orderBy("yr"))
    with_prev = yearly.withColumn("prev_year_revenue", prev)
    return with_prev.select(
        "yr",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("prev_year_revenue")).alias("prev_year_revenue"),
        ratio_pct(F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue")).alias("yoy_growth_pct"),
    ).orderBy("yr")


def top_products(delivered: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, grouped by product id.

    Ties go to the smaller product id. Attributes come from the product
    dimension after the top-n cut, so the join touches only ``n`` rows.
    """
    per_product = delivered.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("sales_amount").alias("revenue")
    )
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)
    attrs = products.select("product_id", "product_name", "category", "brand")
    ranked = top.join(attrs, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_id")))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "product_id",
        "product_name",
        "category",
        "brand",
        F.col("units_sold").cast("long"),
        money(F.col("revenue")).alias("revenue"),
    ).orderBy("rank")


def category_profitability(delivered: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per product category, revenue descending.

    The catalogue is small, so the join is a broadcast on the map side and
    only one partial row per category and task is shuffled.
    """
    joined = delivered.join(products.select("product_id", "category"), "product_id")
    agg = joined.groupBy("category").agg(
        F.sum("sales_amount").alias("revenue"), F.sum("profit_amount").alias("profit")
    )
    return agg.select(
        "category",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("profit")).alias("profit"),
        ratio_pct(F.col("profit"), F.col("revenue")).alias("margin_pct"),
    ).orderBy(F.desc("revenue"), F.asc("category"))


def channel_performance(delivered: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per channel, revenue descending."""
    agg = delivered.groupBy("channel").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("sales_amount").alias("revenue")
    )
    return agg.select(
        "channel",
        F.col("orders").cast("long"),
        money(F.col("revenue")).alias("revenue"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    ).orderBy(F.desc("revenue"), F.asc_nulls_last("channel"))


def orders_per_buyer(delivered: DataFrame) -> DataFrame:
    """(customer_id, orders, revenue) per buyer.

    Grouping by customer first combines a heavy buyer's lines map-side, so a
    reseller account holding a large share of lines does not skew a task.
    """
    return delivered.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("sales_amount").alias("revenue")
    )


def repeat_purchase_rate(delivered: DataFrame) -> DataFrame:
    """Buyers, buyers with more than one order, and their share."""
    buyers = orders_per_buyer(delivered)
    agg = buyers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
    )
    return agg.select(
        F.col("total_customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        ratio_pct(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_rate_pct"),
    )


def regional_sales(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers and revenue per customer region, revenue descending.

    Lines are first reduced to one row per buyer, so the customer join sees
    one row per key on both sides however skewed the buyers are.
    """
    per_buyer = delivered.groupBy("customer_id").agg(F.sum("sales_amount").alias("revenue"))
    joined = per_buyer.join(customers.select("customer_id", "region"), "customer_id")
    agg = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    return agg.select(
        "region", F.col("customers").cast("long"), money(F.col("revenue")).alias("revenue")
    ).orderBy(F.desc("revenue"), F.asc("region"))


def return_rate_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned lines over all lines per category (every status), rate descending."""
    joined = lines.join(products.select("product_id", "category"), "product_id")
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.count_if(F.col("order_status") == F.lit(RETURNED)).alias("returned_items"),
    )
    return agg.select(
        "category",
        F.col("total_line_items").cast("long"),
        F.col("returned_items").cast("long"),
        ratio_pct(F.col("returned_items"), F.col("total_line_items")).alias("return_rate_pct"),
    ).orderBy(F.desc("return_rate_pct"), F.asc("category"))


def quarterly_aov(delivered: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average order value per calendar year and quarter, through the calendar table."""
    joined = delivered.join(
        dim_date.select(F.col("date_id").alias("order_date"), "year", "quarter"), "order_date"
    )
    agg = joined.groupBy("year", "quarter").agg(
        F.sum("sales_amount").alias("revenue"), F.countDistinct("order_id").alias("orders")
    )
    return agg.select(
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    ).orderBy("year", "quarter")


# --- reference SQL (DuckDB, over the raw tables) --------------------------


MONTHLY_TREND_SQL = STAR_SQL + f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {_m('sum(sales_amount)')} AS revenue, {_m('sum(profit_amount)')} AS profit,
       {_pct('sum(profit_amount)', 'sum(sales_amount)')} AS profit_margin_pct
FROM delivered GROUP BY 1 ORDER BY 1"""

YOY_GROWTH_SQL = STAR_SQL + f""",
yearly AS (SELECT strftime(order_date, '%Y') AS yr, sum(sales_amount) AS revenue FROM delivered GROUP BY 1),
lagged AS (SELECT yr, revenue, lag(revenue) OVER (ORDER BY yr) AS prev FROM yearly)
SELECT yr, {_m('revenue')} AS revenue, {_m('prev')} AS prev_year_revenue,
       {_pct('revenue - prev', 'prev')} AS yoy_growth_pct
FROM lagged ORDER BY yr"""

TOP_PRODUCTS_SQL = STAR_SQL + f""",
per_product AS (SELECT product_id, sum(quantity) AS units_sold, sum(sales_amount) AS revenue FROM delivered GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rnk FROM per_product)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.product_id, p.product_name, p.category, p.brand,
       CAST(r.units_sold AS BIGINT) AS units_sold, {_m('r.revenue')} AS revenue
FROM ranked r LEFT JOIN dim_products p ON r.product_id = p.product_id
WHERE r.rnk <= 10 ORDER BY 1"""

CATEGORY_PROFITABILITY_SQL = STAR_SQL + f"""
SELECT p.category, {_m('sum(d.sales_amount)')} AS revenue, {_m('sum(d.profit_amount)')} AS profit,
       {_pct('sum(d.profit_amount)', 'sum(d.sales_amount)')} AS margin_pct
FROM delivered d JOIN dim_products p ON d.product_id = p.product_id
GROUP BY 1 ORDER BY 2 DESC"""

CHANNEL_PERFORMANCE_SQL = STAR_SQL + f"""
SELECT channel, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {_m('sum(sales_amount)')} AS revenue,
       {_ratio('sum(sales_amount)', 'count(DISTINCT order_id)')} AS avg_order_value
FROM delivered GROUP BY 1 ORDER BY 3 DESC"""

REPEAT_PURCHASE_RATE_SQL = STAR_SQL + f""",
buyers AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM delivered GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS total_customers, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers,
       {_pct('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeat_rate_pct
FROM buyers"""

REGIONAL_SALES_SQL = STAR_SQL + f"""
SELECT c.region, CAST(count(DISTINCT d.customer_id) AS BIGINT) AS customers, {_m('sum(d.sales_amount)')} AS revenue
FROM delivered d JOIN dim_customers c ON d.customer_id = c.customer_id
GROUP BY 1 ORDER BY 3 DESC"""

RETURN_RATE_BY_CATEGORY_SQL = STAR_SQL + f"""
SELECT p.category, CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(count(*) FILTER (WHERE f.order_status = 'Returned') AS BIGINT) AS returned_items,
       {_pct("count(*) FILTER (WHERE f.order_status = 'Returned')", 'count(*)')} AS return_rate_pct
FROM fact_lines f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1 ORDER BY 4 DESC"""

QUARTERLY_AOV_SQL = STAR_SQL + f"""
SELECT t.year, t.quarter, {_ratio('sum(d.sales_amount)', 'count(DISTINCT d.order_id)')} AS avg_order_value
FROM delivered d JOIN dim_date t ON d.order_date = t.date_id
GROUP BY 1, 2 ORDER BY 1, 2"""
