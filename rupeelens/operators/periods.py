"""Time-intelligence measures over monthly delivered revenue.

All of them start from one row per month with sales, so the self-joins and
windows below run over a table bounded by the months in the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.functions.numeric import money, ratio_pct
from rupeelens.operators.model import STAR_SQL
from rupeelens.operators.reports import monthly_revenue
from rupeelens.sqltext import money as _m, pct as _pct


def period_over_period(delivered: DataFrame, months: int = 1) -> DataFrame:
    """Monthly revenue against the calendar month ``months`` earlier.

    The prior revenue is null when that month has no delivered lines; the
    growth is null when the prior revenue is null or 0.
    """
    if months < 1:
        raise ValueError("months must be a positive number of months")
    current = monthly_revenue(delivered)
    prior = current.select(
        F.add_months(F.col("month_start"), months).alias("month_start"), F.col("revenue").alias("prior_revenue")
    )
    joined = current.join(prior, "month_start", "left")
    return joined.select(
        "month_start",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("prior_revenue")).alias("prior_revenue"),
        ratio_pct(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")).alias("growth_pct"),
    ).orderBy("month_start")


def same_period_last_year(delivered: DataFrame) -> DataFrame:
    """Monthly revenue against the same calendar month one year earlier."""
    return period_over_period(delivered, 12)


def ytd_revenue(delivered: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that restarts every calendar year."""
    monthly = monthly_revenue(delivered)
    w = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month_start",
        money(F.col("revenue")).alias("revenue"),
        money(F.sum("revenue").over(w)).alias("ytd_revenue"),
    ).orderBy("month_start")


# --- reference SQL (DuckDB, over the raw tables) --------------------------

_MONTHLY_CTE = """,
monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales_amount) AS revenue
            FROM delivered GROUP BY 1)"""


def _shifted_sql(months: int) -> str:
    return STAR_SQL + _MONTHLY_CTE + f"""
SELECT a.month_start, {_m('a.revenue')} AS revenue, {_m('b.revenue')} AS prior_revenue,
       {_pct('a.revenue - b.revenue', 'b.revenue')} AS growth_pct
FROM monthly a LEFT JOIN monthly b ON b.month_start = CAST(a.month_start - INTERVAL {months} MONTH AS DATE)
ORDER BY 1"""


SAME_PERIOD_LAST_YEAR_SQL = _shifted_sql(12)
PERIOD_OVER_PERIOD_SQL = _shifted_sql(1)

YTD_REVENUE_SQL = STAR_SQL + _MONTHLY_CTE + f"""
SELECT month_start, {_m('revenue')} AS revenue,
       {_m('sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start ROWS UNBOUNDED PRECEDING)')}
         AS ytd_revenue
FROM monthly ORDER BY 1"""
