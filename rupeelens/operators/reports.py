"""Report and dashboard datasets: KPIs, channel slices, mix, trend, ticker.

Channel-sliced reports are computed for every canonical channel and for
``All`` in one pass over the lines, not one pass per slice. Sums add up
across channels, so their ``All`` rows are summed from the per-channel
rows. Buyers and repeat rates do not add up (a customer with one order in
each of two channels repeats only in ``All``), so the KPIs recount them per
slice with grouping sets. Null and unlisted channels count in ``All`` only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rupeelens.config import ALL_CHANNELS, CHANNELS, DELIVERED, RETURNED
from rupeelens.functions.dates import month_start, year_month
from rupeelens.functions.numeric import money, ratio, ratio_pct
from rupeelens.operators.model import STAR_SQL
from rupeelens.schemas import AMOUNT
from rupeelens.sqltext import money as _m, pct as _pct, ratio as _ratio


def _is_delivered() -> Column:
    return F.col("order_status") == F.lit(DELIVERED)


def _is_returned() -> Column:
    return F.col("order_status") == F.lit(RETURNED)


def order_rollup(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """One row per order: its customer, channel, status, month, revenue, profit and lines.

    An order's customer, channel, date and status come from its header, so
    they are constant within the order. Reducing to orders first turns every
    later "distinct orders" into a plain count. With ``customers`` (one row
    each) only their orders count; whole orders are matched with them, not lines.
    """
    orders = lines.groupBy("order_id", "customer_id", "channel", "order_status", "order_date").agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("profit_amount").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
    )
    # Not a semi join: Spark would push that below the aggregation, onto the lines.
    return orders if customers is None else orders.join(customers.select("customer_id"), "customer_id")


def _kpi_columns(
    revenue: Column, profit: Column, orders: Column, buyers: Column, repeaters: Column, lines: Column, returned: Column
) -> list[Column]:
    return [
        money(F.coalesce(revenue, F.lit(0))).alias("revenue"),
        money(F.coalesce(profit, F.lit(0))).alias("profit"),
        ratio_pct(F.coalesce(profit, F.lit(0)), F.coalesce(revenue, F.lit(0)), zero=0.0).alias("margin_pct"),
        F.coalesce(orders, F.lit(0)).cast("long").alias("orders"),
        F.coalesce(buyers, F.lit(0)).cast("long").alias("customers"),
        ratio(F.coalesce(revenue, F.lit(0)), F.coalesce(orders, F.lit(0)), zero=0.0).alias("aov"),
        ratio_pct(F.coalesce(repeaters, F.lit(0)), F.coalesce(buyers, F.lit(0)), zero=0.0).alias("repeat_rate_pct"),
        ratio_pct(F.coalesce(returned, F.lit(0)), F.coalesce(lines, F.lit(0)), zero=0.0).alias("return_rate_pct"),
    ]


def _per_customer(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    d = _is_delivered()
    return orders.groupBy(*keys).agg(
        F.sum(F.when(d, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(d, F.col("profit"))).alias("profit"),
        F.count_if(d).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(_is_returned(), F.col("lines")).otherwise(F.lit(0))).alias("returned"),
    )


def kpi_summary(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """The eight headline KPIs over ``lines``; exactly one row, zeros when empty.

    Revenue, profit, orders, buyers, order value and repeat rate use
    delivered lines; the return rate uses all lines. A zero denominator gives
    a zero ratio. With ``customers`` only their orders count.
    """
    per_customer = _per_customer(order_rollup(lines, customers), ["customer_id"])
    agg = per_customer.agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("orders").alias("orders"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeaters"),
        F.sum("lines").alias("lines"),
        F.sum("returned").alias("returned"),
    )
    return agg.select(
        *_kpi_columns(
            F.col("revenue"), F.col("profit"), F.col("orders"), F.col("buyers"),
            F.col("repeaters"), F.col("lines"), F.col("returned"),
        )
    )


def channel_slices(spark: SparkSession, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """The slice labels: ``All`` then the canonical channels, with a display order."""
    names = [ALL_CHANNELS, *channels]
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "channel string, slice_order int")


def _sliced(grouped: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Label grouping-set rows: ``All`` for the rolled-up set, else the exact channel.

    Rows of null or unlisted channels are dropped here; they are already part
    of the ``All`` rows.
    """
    is_all = F.col("_g") == 1
    labelled = grouped.withColumn(
        "channel", F.when(is_all, F.lit(ALL_CHANNELS)).otherwise(F.col("channel"))
    )
    return labelled.where(is_all | F.col("channel").isin(list(channels))).drop("_g")


def kpis_by_channel(lines: DataFrame, channels: Sequence[str] = CHANNELS, customers: DataFrame | None = None) -> DataFrame:
    """The eight KPIs for ``All`` and each canonical channel; empty slices show zeros.

    With ``customers`` only their orders count.
    """
    orders = order_rollup(lines, customers)
    d = _is_delivered()
    per_customer = orders.groupingSets(
        [["channel", "customer_id"], ["customer_id"]], "channel", "customer_id"
    ).agg(
        F.grouping("channel").alias("_g"),
        F.sum(F.when(d, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(d, F.col("profit"))).alias("profit"),
        F.count_if(d).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(_is_returned(), F.col("lines")).otherwise(F.lit(0))).alias("returned"),
    )
    per_slice = _sliced(per_customer, channels).groupBy("channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("orders").alias("orders"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeaters"),
        F.sum("lines").alias("lines"),
        F.sum("returned").alias("returned"),
    )
    slices = channel_slices(lines.sparkSession, channels)
    joined = slices.join(per_slice, "channel", "left")
    return joined.select(
        "channel",
        *_kpi_columns(
            F.col("revenue"), F.col("profit"), F.col("orders"), F.col("buyers"),
            F.col("repeaters"), F.col("lines"), F.col("returned"),
        ),
        "slice_order",
    ).orderBy("slice_order").drop("slice_order")


def _per_channel_and_all(
    df: DataFrame, keys: Sequence[str], sums: dict[str, Column], channels: Sequence[str]
) -> DataFrame:
    """Sums per (channel, keys) for each canonical channel, plus ``All`` rows.

    Sums add up across channels, so ``All`` is summed from the per-channel
    rows (null and unlisted channels included) instead of re-reading the
    lines. Each of these rows counts for its slices in one pass: with a branch
    per slice Spark would filter the lines of one branch by channel and then
    aggregate them twice.
    """
    per_channel = df.groupBy("channel", *keys).agg(*[expr.alias(name) for name, expr in sums.items()])
    named = F.when(F.col("channel").isin(list(channels)), F.col("channel"))
    slices = per_channel.withColumn("channel", F.explode(F.array_compact(F.array(F.lit(ALL_CHANNELS), named))))
    return slices.groupBy("channel", *keys).agg(*[F.sum(name).alias(name) for name in sums])


def monthly_trend_by_channel(
    delivered: DataFrame, channels: Sequence[str] = CHANNELS, customers: DataFrame | None = None
) -> DataFrame:
    """Monthly revenue, profit and orders per channel slice and for ``All``.

    Lines are first reduced to orders; an order has one channel and one
    month, so order counts add up across channels like the sums do. With
    ``customers`` only their orders count.
    """
    orders = order_rollup(delivered, customers).withColumn("month", year_month(F.col("order_date")))
    grouped = _per_channel_and_all(
        orders,
        ["month"],
        {"revenue": F.sum("revenue"), "profit": F.sum("profit"), "orders": F.count(F.lit(1))},
        channels,
    )
    return grouped.select(
        "channel",
        "month",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("profit")).alias("profit"),
        F.col("orders").cast("long"),
    ).orderBy("channel", "month")


def category_by_channel(delivered: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Revenue, profit and margin per category for each channel slice and ``All``."""
    grouped = _per_channel_and_all(
        delivered,
        ["category"],
        {"revenue": F.sum("sales_amount"), "profit": F.sum("profit_amount")},
        channels,
    )
    return grouped.select(
        "channel",
        "category",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("profit")).alias("profit"),
        ratio_pct(F.col("profit"), F.col("revenue")).alias("margin_pct"),
    ).orderBy("channel", F.desc("revenue"), "category")


def top_products_by_channel(delivered: DataFrame, n: int = 8, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """The ``n`` best-selling (name, category) groups per channel slice and for ``All``.

    The per-slice cut is a ``row_number`` filter that Spark evaluates with a
    partial top-n before the shuffle.
    """
    grouped = _per_channel_and_all(
        delivered,
        ["product_name", "category"],
        {"revenue": F.sum("sales_amount"), "units": F.sum("quantity")},
        channels,
    )
    w = Window.partitionBy("channel").orderBy(F.desc("revenue"), F.asc("product_name"), F.asc("category"))
    ranked = grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "channel",
        F.col("rank").cast("int"),
        "product_name",
        "category",
        money(F.col("revenue")).alias("revenue"),
        F.col("units").cast("long"),
    ).orderBy("channel", "rank")


def region_by_channel(delivered: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Revenue per customer region for each channel slice and ``All``, revenue descending."""
    grouped = _per_channel_and_all(delivered, ["region"], {"revenue": F.sum("sales_amount")}, channels)
    return grouped.select("channel", "region", money(F.col("revenue")).alias("revenue")).orderBy(
        "channel", F.desc("revenue"), "region"
    )


def channel_mix(delivered: DataFrame) -> DataFrame:
    """Each channel value's share of delivered revenue, revenue descending.

    The total is a window over the per-channel rows (a handful), not a
    second pass over the lines.
    """
    per_channel = delivered.groupBy("channel").agg(F.sum("sales_amount").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_channel.select(
        "channel",
        money(F.col("revenue")).alias("revenue"),
        ratio_pct(F.col("revenue"), total).alias("share_pct"),
    ).orderBy(F.desc("revenue"), F.asc_nulls_last("channel"))


def monthly_revenue(delivered: DataFrame) -> DataFrame:
    """(month_start, revenue) for months with delivered lines."""
    return delivered.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.sum("sales_amount").alias("revenue")
    )


def monthly_revenue_filled(delivered: DataFrame) -> DataFrame:
    """Revenue for every month from the first to the last sale; empty months are 0."""
    monthly = monthly_revenue(delivered)
    spine = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).where(
        F.col("lo").isNotNull()
    ).select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"))
    return spine.join(monthly, "month_start", "left").select(
        "month_start", money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue")
    ).orderBy("month_start")


def top_product_names(delivered: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest revenue, products sharing a name merged."""
    joined = delivered.join(products.select("product_id", "product_name"), "product_id")
    per_name = joined.groupBy("product_name").agg(F.sum("sales_amount").alias("revenue"))
    top = per_name.orderBy(F.desc("revenue"), F.asc("product_name")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_name"))))
    return ranked.select(F.col("rank").cast("int"), "product_name", money(F.col("revenue")).alias("revenue")).orderBy(
        "rank"
    )


def recent_orders(delivered_enriched: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` latest delivered lines for the order ticker (lines, not orders).

    Spark keeps the top ``n`` per task before merging, so only ``n`` rows per
    task move.
    """
    order = [F.desc("order_date"), F.asc("order_item_id")]
    top = delivered_enriched.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("position").cast("int"),
        "order_item_id",
        "order_id",
        "order_date",
        "city",
        "category",
        F.col("sales_amount").cast(AMOUNT).alias("amount"),
        "channel",
    ).orderBy("position")


def date_coverage(lines: DataFrame) -> DataFrame:
    """First and last order date over all statuses, and ``"<first> to <last>"``."""
    agg = lines.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    return agg.select(
        "first_date",
        "last_date",
        F.concat(
            F.date_format("first_date", "yyyy-MM-dd"), F.lit(" to "), F.date_format("last_date", "yyyy-MM-dd")
        ).alias("date_range"),
    )


def eda_summary(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One-row summary of the exploratory report.

    Totals and order value in whole rupees (half up), margin, repeat and
    return rates to one place; registered customers count the customer
    table, buyers or not. Null ratios when a denominator is 0.
    """
    per_customer = _per_customer(order_rollup(lines), ["customer_id"])
    line_stats = per_customer.agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("orders").alias("orders"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeaters"),
        F.sum("lines").alias("lines"),
        F.sum("returned").alias("returned"),
        F.lit(0).cast("long").alias("registered"),
    )
    registered = customers.agg(
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("revenue", "decimal(28,2)"), ("profit", "decimal(28,2)"), ("orders", "long"), ("buyers", "long"),
            ("repeaters", "long"), ("lines", "long"), ("returned", "long"),
        )],
        F.count(F.lit(1)).alias("registered"),
    )
    both = line_stats.unionByName(registered).agg(
        *[F.sum(c).alias(c) for c in ("revenue", "profit", "orders", "buyers", "repeaters", "lines", "returned", "registered")]
    )
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    profit = F.coalesce(F.col("profit"), F.lit(0))
    return both.select(
        F.round(revenue, 0).cast("decimal(18,0)").alias("total_revenue"),
        F.round(profit, 0).cast("decimal(18,0)").alias("total_profit"),
        ratio_pct(profit, revenue, places=1).alias("margin_pct"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("delivered_orders"),
        F.round(F.try_divide(revenue.cast("decimal(24,4)"), F.col("orders").cast("decimal(24,4)")), 0)
        .cast("decimal(18,0)")
        .alias("aov"),
        F.col("registered").cast("long").alias("registered_customers"),
        ratio_pct(F.col("repeaters"), F.col("buyers"), places=1).alias("repeat_rate_pct"),
        ratio_pct(F.col("returned"), F.col("lines"), places=1).alias("return_rate_pct"),
    )


# --- reference SQL (DuckDB, over the raw tables) --------------------------

_SLICES_CTE = """,
slices AS (SELECT * FROM (VALUES ('All', 0), ('Website', 1), ('Mobile App', 2), ('Marketplace', 3),
                                  ('Social Commerce', 4)) AS t(channel, slice_order))"""

_IN_SLICE = "(s.channel = 'All' OR e.channel = s.channel)"


def _kpi_select(prefix: str) -> str:
    return f"""{_m('coalesce(revenue, 0)')} AS revenue, {_m('coalesce(profit, 0)')} AS profit,
       {_pct('coalesce(profit, 0)', 'coalesce(revenue, 0)', zero='0.0')} AS margin_pct,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(buyers, 0) AS BIGINT) AS customers,
       {_ratio('coalesce(revenue, 0)', 'coalesce(orders, 0)', zero='0.0')} AS aov,
       {_pct('coalesce(repeaters, 0)', 'coalesce(buyers, 0)', zero='0.0')} AS repeat_rate_pct,
       {_pct('coalesce(returned, 0)', 'coalesce(lines, 0)', zero='0.0')} AS return_rate_pct"""


_KPI_AGGS = """sum(CASE WHEN e.order_status = 'Delivered' THEN e.sales_amount END) AS revenue,
         sum(CASE WHEN e.order_status = 'Delivered' THEN e.profit_amount END) AS profit,
         count(DISTINCT CASE WHEN e.order_status = 'Delivered' THEN e.order_id END) AS orders,
         count(DISTINCT CASE WHEN e.order_status = 'Delivered' THEN e.customer_id END) AS buyers,
         count(e.order_item_id) AS lines,
         count(e.order_item_id) FILTER (WHERE e.order_status = 'Returned') AS returned"""

KPI_SUMMARY_SQL = STAR_SQL + f""",
k AS (SELECT {_KPI_AGGS} FROM enriched e),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS repeaters
      FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM enriched_delivered GROUP BY 1))
SELECT {_kpi_select('')} FROM k, r"""

KPIS_BY_CHANNEL_SQL = STAR_SQL + _SLICES_CTE + f""",
k AS (SELECT s.channel, s.slice_order, {_KPI_AGGS}
      FROM slices s LEFT JOIN enriched e ON {_IN_SLICE} GROUP BY 1, 2),
per_buyer AS (
  SELECT s.channel, e.customer_id, count(DISTINCT e.order_id) AS n
  FROM slices s JOIN enriched_delivered e ON {_IN_SLICE} GROUP BY 1, 2),
r AS (SELECT channel, count(*) FILTER (WHERE n > 1) AS repeaters FROM per_buyer GROUP BY 1)
SELECT k.channel, {_kpi_select('')}
FROM k LEFT JOIN r ON k.channel = r.channel ORDER BY k.slice_order"""

MONTHLY_TREND_BY_CHANNEL_SQL = STAR_SQL + _SLICES_CTE + f"""
SELECT s.channel, strftime(e.order_date, '%Y-%m') AS month, {_m('sum(e.sales_amount)')} AS revenue,
       {_m('sum(e.profit_amount)')} AS profit, CAST(count(DISTINCT e.order_id) AS BIGINT) AS orders
FROM slices s JOIN enriched_delivered e ON {_IN_SLICE} GROUP BY 1, 2 ORDER BY 1, 2"""

CATEGORY_BY_CHANNEL_SQL = STAR_SQL + _SLICES_CTE + f"""
SELECT s.channel, e.category, {_m('sum(e.sales_amount)')} AS revenue, {_m('sum(e.profit_amount)')} AS profit,
       {_pct('sum(e.profit_amount)', 'sum(e.sales_amount)')} AS margin_pct
FROM slices s JOIN enriched_delivered e ON {_IN_SLICE} GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

TOP_PRODUCTS_BY_CHANNEL_SQL = STAR_SQL + _SLICES_CTE + f""",
per_name AS (
  SELECT s.channel, e.product_name, e.category, sum(e.sales_amount) AS revenue, sum(e.quantity) AS units
  FROM slices s JOIN enriched_delivered e ON {_IN_SLICE} GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, product_name, category) AS rnk FROM per_name)
SELECT channel, CAST(rnk AS INTEGER) AS rank, product_name, category, {_m('revenue')} AS revenue,
       CAST(units AS BIGINT) AS units
FROM ranked WHERE rnk <= 8 ORDER BY 1, 2"""

REGION_BY_CHANNEL_SQL = STAR_SQL + _SLICES_CTE + f"""
SELECT s.channel, e.region, {_m('sum(e.sales_amount)')} AS revenue
FROM slices s JOIN enriched_delivered e ON {_IN_SLICE} GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

CHANNEL_MIX_SQL = STAR_SQL + f""",
per_channel AS (SELECT channel, sum(sales_amount) AS revenue FROM enriched_delivered GROUP BY 1)
SELECT channel, {_m('revenue')} AS revenue, {_pct('revenue', 'sum(revenue) OVER ()')} AS share_pct
FROM per_channel ORDER BY 2 DESC"""

MONTHLY_REVENUE_FILLED_SQL = STAR_SQL + """,
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales_amount) AS revenue
            FROM delivered GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
                 AS month_start FROM monthly)
SELECT s.month_start, CAST(coalesce(m.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM spine s LEFT JOIN monthly m ON s.month_start = m.month_start
WHERE s.month_start IS NOT NULL ORDER BY 1"""

TOP_PRODUCT_NAMES_SQL = STAR_SQL + f""",
per_name AS (SELECT p.product_name, sum(d.sales_amount) AS revenue
             FROM delivered d JOIN dim_products p ON d.product_id = p.product_id GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_name) AS rnk FROM per_name)
SELECT CAST(rnk AS INTEGER) AS rank, product_name, {_m('revenue')} AS revenue FROM ranked WHERE rnk <= 10 ORDER BY 1"""

RECENT_ORDERS_SQL = STAR_SQL + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY order_date DESC, order_item_id) AS rnk FROM enriched_delivered)
SELECT CAST(rnk AS INTEGER) AS position, order_item_id, order_id, order_date, city, category,
       CAST(sales_amount AS DECIMAL(18,2)) AS amount, channel
FROM ranked WHERE rnk <= 60 ORDER BY 1"""

DATE_COVERAGE_SQL = STAR_SQL + """
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       strftime(min(order_date), '%Y-%m-%d') || ' to ' || strftime(max(order_date), '%Y-%m-%d') AS date_range
FROM fact_lines"""

EDA_SUMMARY_SQL = STAR_SQL + f""",
d AS (SELECT sum(sales_amount) AS revenue, sum(profit_amount) AS profit, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS buyers FROM delivered),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS repeaters
      FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM delivered GROUP BY 1)),
a AS (SELECT count(*) AS lines, count(*) FILTER (WHERE order_status = 'Returned') AS returned FROM fact_lines),
c AS (SELECT count(*) AS registered FROM dim_customers)
SELECT CAST(round(coalesce(revenue, 0), 0) AS DECIMAL(18,0)) AS total_revenue,
       CAST(round(coalesce(profit, 0), 0) AS DECIMAL(18,0)) AS total_profit,
       {_pct('coalesce(profit, 0)', 'coalesce(revenue, 0)', 1)} AS margin_pct,
       CAST(orders AS BIGINT) AS delivered_orders,
       CASE WHEN orders = 0 THEN NULL ELSE
         CAST(round(CAST(CAST(revenue AS DOUBLE) / orders AS DECIMAL(38,10)), 0) AS DECIMAL(18,0)) END AS aov,
       CAST(registered AS BIGINT) AS registered_customers,
       {_pct('repeaters', 'buyers', 1)} AS repeat_rate_pct,
       {_pct('returned', 'lines', 1)} AS return_rate_pct
FROM d, r, a, c"""
