"""Where buyers place their next order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.functions.dates import month_start
from rupeelens.functions.numeric import ratio_pct
from rupeelens.operators.model import STAR_SQL
from rupeelens.sqltext import pct as _pct


def channel_switching(delivered: DataFrame) -> DataFrame:
    """How often an order on one channel is followed by the buyer's next one on each channel.

    An order counts once, however many lines it has; a buyer's orders follow each
    other by date, then order_id. Unlisted channels and null are values of their own.

    Orders are paired within each buyer's months first, then the last one of a month
    with the first of the buyer's next month. So a reseller with very many orders is
    dealt over many tasks, and only two orders a month meet in one.
    """
    orders = delivered.select("customer_id", "order_id", "order_date", "channel").distinct().withColumn("month", month_start(F.col("order_date")))
    in_month = Window.partitionBy("customer_id", "month").orderBy("order_date", "order_id")
    within = orders.select(
        F.col("channel").alias("from_channel"), F.lead(F.struct("channel")).over(in_month).alias("next")
    )
    order = F.struct("order_date", "order_id", "channel")
    months = orders.groupBy("customer_id", "month").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    across = months.select(
        F.col("last.channel").alias("from_channel"), F.lead(F.struct("first.channel")).over(by_month).alias("next")
    )
    pairs = within.unionByName(across).where("next is not null")
    counted = pairs.groupBy("from_channel", F.col("next.channel").alias("to_channel")).agg(F.count("*").alias("next_orders"))
    all_next = F.sum("next_orders").over(Window.partitionBy("from_channel"))
    return counted.withColumn("share_pct", ratio_pct(F.col("next_orders"), all_next))


# --- reference SQL (DuckDB, over the raw tables) --------------------------

CHANNEL_SWITCHING_SQL = STAR_SQL + f""",
placed AS (SELECT DISTINCT customer_id, order_id, order_date, channel FROM delivered),
followed AS (
  SELECT channel AS from_channel, lead(channel) OVER w AS to_channel, lead(order_id) OVER w AS next_order
  FROM placed WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
counted AS (
  SELECT from_channel, to_channel, count(*) AS next_orders FROM followed WHERE next_order IS NOT NULL GROUP BY 1, 2)
SELECT *, {_pct('next_orders', 'sum(next_orders) OVER (PARTITION BY from_channel)')} AS share_pct FROM counted"""
