"""Named queries: one function of ``(spark, source_dir)`` per report.

Each reads the four raw exports under ``source_dir``, builds the parts of the
star it needs as one lazy plan and returns the report DataFrame. Passing
``star=Star.from_warehouse(spark, root)`` instead runs the same report on
the star the ETL job loaded. They are the entry points a scheduler or
notebook calls; the operators they compose live in
:mod:`rupeelens.operators`.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.config import AS_OF
from rupeelens.operators import approx, baskets, breakdowns, cube, forecast, model, periods, ranking, reconciliation, reports, rfm, sales, slicing, switching
from rupeelens.plans import jobs, pages
from rupeelens.plans.star import Star
from rupeelens.schemas import FACT_COLUMNS
from rupeelens.sources.fact import read_fact, write_fact
from rupeelens.sources.warehouse import read_table, warehouse_root, write_table


def _star(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> Star:
    """The given star, or one built from the raw exports under ``source_dir``."""
    return star if star is not None else Star.from_path(spark, source_dir, as_of=AS_OF)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as warehouse table ``name`` (replacing it) and read it back."""
    write_table(df, name)
    return read_table(df.sparkSession, name)


# --- star schema -----------------------------------------------------------


def fact_sales(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Build the line-grain sales fact and write it to the warehouse, in the ETL's layout."""
    root = warehouse_root(spark)
    write_fact(_star(spark, source_dir, star).fact_sales, root)
    return read_fact(spark, root).select(*FACT_COLUMNS)


def dim_customers(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Build the customer dimension and write it to the warehouse."""
    return _written(_star(spark, source_dir, star).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Build the product dimension and write it to the warehouse."""
    return _written(_star(spark, source_dir, star).dim_products, "dim_products")


def dim_date(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Build the calendar dimension over the fact's date range and write it."""
    return _written(_star(spark, source_dir, star).dim_date, "dim_date")


def sales_enriched(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Fact lines with product and customer attributes (known customers only)."""
    star = _star(spark, source_dir, star)
    return model.sales_enriched(star.fact_sales, star.dim_products, star.dim_customers)


def orphan_lines(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Quarantine raw lines whose order or product is unknown, and write them."""
    return _written(_star(spark, source_dir, star).orphan_lines, "quarantine_order_items")


def slice_sales(
    spark: SparkSession,
    source_dir: str,
    date_from: date | None = date(2024, 1, 1),
    date_to: date | None = date(2025, 12, 31),
    regions=("North", "South", "West"),
    channels=("Website", "Mobile App"),
    star: Star | None = None,
) -> DataFrame:
    """The fact restricted by a date range, customer regions and channels."""
    star = _star(spark, source_dir, star)
    return slicing.slice_sales(star.sliceable_fact, star.dim_customers, date_from, date_to, regions, channels)


# --- data quality ----------------------------------------------------------


def _star_tables(star: Star, fact: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_customers": star.dim_customers,
        "dim_products": star.dim_products,
        "dim_date": star.dim_date,
        "dim_channel": star.dim_channel,
        "fact_sales": fact,
    }


# --- sales library ---------------------------------------------------------


def monthly_trend(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered orders, revenue, profit and margin per month, in month order."""
    return sales.monthly_trend(_star(spark, source_dir, star).delivered)


def yoy_growth(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Yearly delivered revenue against the previous year present in the data."""
    return sales.yoy_growth(_star(spark, source_dir, star).delivered)


def top_products(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The ten products with the highest delivered revenue, by product id."""
    star = _star(spark, source_dir, star)
    return sales.top_products(star.delivered, star.dim_products)


def category_profitability(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered revenue, profit and margin per product category."""
    star = _star(spark, source_dir, star)
    return sales.category_profitability(star.delivered, star.dim_products)


def channel_performance(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered orders, revenue and average order value per channel."""
    return sales.channel_performance(_star(spark, source_dir, star).delivered)


def repeat_purchase_rate(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Share of buyers with more than one delivered order."""
    return sales.repeat_purchase_rate(_star(spark, source_dir, star).delivered)


def regional_sales(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered buyers and revenue per customer region."""
    star = _star(spark, source_dir, star)
    return sales.regional_sales(star.delivered, star.dim_customers)


def return_rate_by_category(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Returned lines over all lines per category, every status."""
    star = _star(spark, source_dir, star)
    return sales.return_rate_by_category(star.lines, star.dim_products)


def quarterly_aov(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Average delivered order value per year and quarter, through the calendar."""
    star = _star(spark, source_dir, star)
    return sales.quarterly_aov(star.delivered, star.dim_date)


# --- customers: RFM and cohorts ------------------------------------------


def global_rank(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Every buyer's exact position by delivered monetary value (ties by id)."""
    metrics = rfm.rfm_metrics(_star(spark, source_dir, star).delivered)
    ranked = ranking.global_rank(metrics.select("customer_id", "monetary"), [F.col("monetary"), F.col("customer_id")])
    return ranked.select("customer_id", "monetary", "position")


def rfm_metrics(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every buyer at the as-of date."""
    return rfm.rfm_metrics(_star(spark, source_dir, star).delivered, AS_OF)


def _rfm_quantile(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    return rfm.rfm_quantile(rfm.rfm_metrics(_star(spark, source_dir, star).delivered, AS_OF))


def rfm_quantile(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """RFM quartile scores cut from exact ranks, with segments."""
    return _rfm_quantile(spark, source_dir, star)


def rfm_ntile(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """RFM scores as NTILE(4) tiles, with segments, by monetary descending."""
    return rfm.rfm_ntile(rfm.rfm_metrics(_star(spark, source_dir, star).delivered, AS_OF))


def rfm_segment_summary(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Buyers and mean monetary value per RFM segment."""
    return rfm.rfm_segment_summary(_rfm_quantile(spark, source_dir, star))


def rfm_stratified_sample(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """A seeded sample of at most 40 buyers per RFM segment."""
    return rfm.rfm_stratified_sample(_rfm_quantile(spark, source_dir, star), k=40, seed=42)


def customer_rfm_snapshot(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Every registered customer with RFM values and segment; non-buyers marked."""
    star = _star(spark, source_dir, star)
    scored = rfm.rfm_quantile(rfm.rfm_metrics(star.delivered, AS_OF))
    return rfm.customer_rfm_snapshot(star.dim_customers, scored)


def rfm_by_period(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Recency, frequency and monetary per buyer within each calendar month."""
    return rfm.rfm_by_period(_star(spark, source_dir, star).delivered, "month")


def approx_rfm_cuts(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Approximate quartile cut points of recency, frequency and monetary."""
    return rfm.rfm_cuts_approx(rfm.rfm_metrics(_star(spark, source_dir, star).delivered, AS_OF))


# --- dashboard and report datasets ---------------------------------------


def kpi_summary(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The eight headline KPIs over the dashboard lines."""
    star = _star(spark, source_dir, star)
    return reports.kpi_summary(star.lines, star.dim_customers)


def kpis_by_channel(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The eight KPIs for All and each channel, buyers recounted per slice."""
    star = _star(spark, source_dir, star)
    return reports.kpis_by_channel(star.lines, customers=star.dim_customers)


def monthly_trend_by_channel(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Monthly delivered revenue, profit and orders per channel slice."""
    star = _star(spark, source_dir, star)
    return reports.monthly_trend_by_channel(star.delivered, customers=star.dim_customers)


def category_by_channel(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered revenue, profit and margin per category per channel slice."""
    return reports.category_by_channel(_star(spark, source_dir, star).delivered_by("channel", "category"))


def top_products_by_channel(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The eight best (name, category) groups per channel slice."""
    return reports.top_products_by_channel(_star(spark, source_dir, star).delivered_by("channel", "product_name", "category"), 8)


def region_by_channel(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered revenue per customer region per channel slice."""
    return reports.region_by_channel(_star(spark, source_dir, star).delivered_by("channel"))


def channel_mix(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Each channel's share of delivered revenue."""
    return reports.channel_mix(_star(spark, source_dir, star).delivered_by("channel"))


def monthly_revenue_filled(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Monthly delivered revenue from first to last sale, empty months as zero."""
    return reports.monthly_revenue_filled(_star(spark, source_dir, star).delivered)


def top_product_names(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The ten product names with the highest delivered revenue."""
    star = _star(spark, source_dir, star)
    return reports.top_product_names(star.delivered, star.dim_products, 10)


def recent_orders(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The sixty latest delivered lines for the order ticker."""
    return reports.recent_orders(_star(spark, source_dir, star).enriched_delivered, 60)


def eda_summary(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """The one-row summary of the exploratory report."""
    star = _star(spark, source_dir, star)
    return reports.eda_summary(star.lines, star.dim_customers)


def date_coverage(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """First and last order date and the caption text."""
    return reports.date_coverage(_star(spark, source_dir, star).lines)


# --- breakdowns ------------------------------------------------------------


def payment_mix(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered orders and revenue per month and payment method."""
    return breakdowns.payment_mix(_star(spark, source_dir, star).delivered)


def weekend_festive_sales(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered orders and revenue by weekend and festive season."""
    star = _star(spark, source_dir, star)
    return breakdowns.weekend_festive_sales(star.delivered, star.dim_date)


def shipping_revenue(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Shipping charged on delivered orders per month and channel."""
    return breakdowns.shipping_revenue(_star(spark, source_dir, star).delivered)


def discount_depth(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Revenue given away to discounts per month and category."""
    star = _star(spark, source_dir, star)
    return breakdowns.discount_depth(star.delivered, star.dim_products)


# --- time intelligence -----------------------------------------------------


def same_period_last_year(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Monthly delivered revenue against the same month a year earlier."""
    return periods.same_period_last_year(_star(spark, source_dir, star).delivered)


def period_over_period(
    spark: SparkSession, source_dir: str | None, months: int = 1, star: Star | None = None
) -> DataFrame:
    """Monthly delivered revenue against the month ``months`` earlier."""
    return periods.period_over_period(_star(spark, source_dir, star).delivered, months)


def ytd_revenue(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Monthly delivered revenue with a year-to-date running total."""
    return periods.ytd_revenue(_star(spark, source_dir, star).delivered)


# --- estimates -------------------------------------------------------------


def approx_monthly_buyers(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Exact monthly orders and sketch-estimated monthly buyers."""
    return approx.approx_monthly_buyers(_star(spark, source_dir, star).delivered)


def approx_channel_buyers(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Exact revenue and sketch-estimated buyers and orders per channel slice."""
    return approx.approx_channel_buyers(_star(spark, source_dir, star).enriched_delivered)


def bought_together(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """For every product, the five others most often in the same delivered order."""
    return baskets.bought_together(_star(spark, source_dir, star).delivered)


def sales_cube(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """Delivered sales for every mix of month, channel, category and region, written to the warehouse."""
    star = _star(spark, source_dir, star)
    return _written(cube.sales_cube(star.delivered, star.dim_products, star.dim_customers), "sales_cube")


def sliced_report_pages(
    spark: SparkSession,
    source_dir: str | None,
    date_from: date | None = date(2024, 1, 1),
    date_to: date | None = date(2025, 12, 31),
    regions=("North", "South", "West"),
    channels=("Website", "Mobile App"),
    star: Star | None = None,
) -> DataFrame:
    """All report pages under one set of date, region and channel filters."""
    root = f"{warehouse_root(spark)}/report_pages/{uuid.uuid4().hex}"
    return pages.report_pages(_star(spark, source_dir, star), root, date_from, date_to, regions, channels)


def channel_switching(spark: SparkSession, source_dir: str | None, star: Star | None = None) -> DataFrame:
    """On which channel buyers place their next order."""
    return switching.channel_switching(_star(spark, source_dir, star).delivered)


def segment_migration(
    spark: SparkSession, source_dir: str | None, earlier: date = date(2026, 3, 31), later: date = AS_OF, star: Star | None = None
) -> DataFrame:
    """Every buyer's RFM segment a quarter ago and now."""
    return rfm.segment_migration(_star(spark, source_dir, star).delivered, earlier, later)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every raw order line and its value on the way to the dashboard's revenue."""
    raw = _star(spark, source_dir).raw
    return reconciliation.revenue_reconciliation(raw.items, raw.orders, raw.products, raw.customers)


def demand_forecast(spark: SparkSession, source_dir: str | None, last_month: date = AS_OF.replace(day=1), star: Star | None = None) -> DataFrame:
    """Expected units of every product in each of the three months after ``last_month``."""
    built = _star(spark, source_dir, star)
    return forecast.demand_forecast(built.delivered, built.dim_products, last_month)


#: Delivered orders and revenue by year, channel, category and region: what star_sql runs unless told otherwise.
SALES_BY_DIMENSIONS = """
SELECT d.year, c.channel_name, p.category, k.region,
       COUNT(DISTINCT f.order_id) AS orders, CAST(SUM(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_sales f
JOIN dim_date d ON f.order_date = d.date_id
JOIN dim_channel c ON f.channel = c.channel_name
JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_customers k ON f.customer_id = k.customer_id
WHERE f.order_status = 'Delivered'
GROUP BY d.year, c.channel_name, p.category, k.region"""


def star_sql(spark: SparkSession, source_dir: str | None, statement: str = SALES_BY_DIMENSIONS, star: Star | None = None) -> DataFrame:
    """The rows of any SELECT over dim_customers, dim_products, dim_date, dim_channel and fact_sales.

    With ``star`` the statement reads the loaded tables; otherwise they are
    loaded from the raw exports first. The names stay in the session's catalog.
    """
    if star is None:
        root = f"{warehouse_root(spark)}/star_sql"
        jobs.load_star(_star(spark, source_dir), root)
        star = Star.from_warehouse(spark, root)
    star.register_views()
    return spark.sql(statement)


# The same statement in DuckDB over the raw tables.
STAR_SQL_SQL = model.STAR_SQL + """
, dim_channel AS (SELECT UNNEST(['Website', 'Mobile App', 'Marketplace', 'Social Commerce']) AS channel_name)
""" + SALES_BY_DIMENSIONS
