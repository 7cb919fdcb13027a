"""Report filters applied to the sales fact before any analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.config import ALL_CHANNELS
from rupeelens.operators.model import STAR_SQL


def channel_slice(lines: DataFrame, channel: str, all_label: str = ALL_CHANNELS) -> DataFrame:
    """Lines of one channel (exact text); the ``All`` label keeps every line."""
    if channel == all_label:
        return lines
    return lines.where(F.col("channel") == F.lit(channel))


def slice_sales(
    fact: DataFrame,
    customers: DataFrame | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Keep fact lines that pass every given filter; an absent filter keeps all.

    Dates are inclusive and compared on order_date. On a stored fact that
    carries its ``order_month`` partition column the same range is applied
    to it too, so whole month folders are skipped. Regions are the
    customer's dimension region (exact text): the customer table is filtered
    first and semi-joined, so lines of unknown customers fail a region filter.
    Channels are exact text; null fails.
    """
    out = fact
    partitioned = "order_month" in fact.columns
    if date_from is not None:
        out = out.where(F.col("order_date") >= F.lit(date_from))
        if partitioned:
            out = out.where(F.col("order_month") >= F.lit(date_from.strftime("%Y-%m")))
    if date_to is not None:
        out = out.where(F.col("order_date") <= F.lit(date_to))
        if partitioned:
            out = out.where(F.col("order_month") <= F.lit(date_to.strftime("%Y-%m")))
    if channels is not None:
        out = out.where(F.col("channel").isin(list(channels)))
    if regions is not None:
        if customers is None:
            raise ValueError("a region filter needs the customer dimension")
        keep = customers.where(F.col("region").isin(list(regions))).select("customer_id")
        out = out.join(keep, "customer_id", "left_semi")
    return out.select(*[c for c in fact.columns if c != "order_month"])


# --- reference SQL (DuckDB, over the raw tables) --------------------------
# The report filter with its default parameters: 2024-01-01 to 2025-12-31,
# regions North, South and West, channels Website and Mobile App.

SLICE_SALES_SQL = STAR_SQL + """
SELECT * FROM fact_sales
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  AND channel IN ('Website', 'Mobile App')
  AND customer_id IN (SELECT customer_id FROM dim_customers WHERE region IN ('North', 'South', 'West'))"""
