"""Approximate distinct counts with mergeable sketches.

Each task folds its rows into a HyperLogLog sketch (Apache DataSketches,
built into Spark), so only one small sketch per group and task is shuffled
instead of every distinct id. Sketches of channels union into the ``All``
slice without touching the lines again. At ``lg_k = 14`` the relative
standard error is about 0.8%; below a few hundred ids the sketch still
holds every id and the estimate is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.config import ALL_CHANNELS, CHANNELS
from rupeelens.functions.dates import year_month
from rupeelens.functions.numeric import money
from rupeelens.operators.reports import channel_slices

LG_K = 14


def _estimate(sketch: str):
    """Estimate of a sketch column; 0 for a slice without rows."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_monthly_buyers(delivered: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact distinct orders and estimated distinct buyers per month."""
    # One row per order first: counting distinct orders beside the sketch would
    # build a sketch for every order.
    orders = delivered.select("order_id", year_month(F.col("order_date")).alias("year_month"), "customer_id").distinct()
    agg = orders.groupBy("year_month").agg(
        F.count("order_id").alias("orders"),
        F.hll_sketch_agg("customer_id", lg_k).alias("_buyers"),
    )
    return agg.select(
        "year_month",
        F.col("orders").cast("long"),
        F.hll_sketch_estimate("_buyers").cast("long").alias("buyers_estimate"),
    ).orderBy("year_month")


def approx_channel_buyers(delivered: DataFrame, channels: Sequence[str] = CHANNELS, lg_k: int = LG_K) -> DataFrame:
    """Exact revenue and estimated distinct buyers and orders for ``All`` and each channel."""
    per_channel = delivered.groupBy("channel").agg(
        F.sum("sales_amount").alias("revenue"),
        F.hll_sketch_agg("customer_id", lg_k).alias("_buyers"),
        F.hll_sketch_agg("order_id", lg_k).alias("_orders"),
    )
    overall = per_channel.agg(
        F.sum("revenue").alias("revenue"),
        F.hll_union_agg("_buyers").alias("_buyers"),
        F.hll_union_agg("_orders").alias("_orders"),
    ).select(F.lit(ALL_CHANNELS).alias("channel"), "revenue", "_buyers", "_orders")
    named = per_channel.where(F.col("channel").isin(list(channels)))
    sketches = named.unionByName(overall)
    joined = channel_slices(delivered.sparkSession, channels).join(sketches, "channel", "left")
    return joined.select(
        "channel",
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        _estimate("_buyers").alias("buyers_estimate"),
        _estimate("_orders").alias("orders_estimate"),
        "slice_order",
    ).orderBy("slice_order").drop("slice_order")
