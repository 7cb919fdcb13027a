"""Units that each product will sell in the months ahead."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.functions.dates import month_start


def demand_forecast(delivered: DataFrame, products: DataFrame, last_month: date, months: int = 3) -> DataFrame:
    """(product_id, month_start, units): expected units of every product in each month after ``last_month``.

    A product's level is its mean monthly units over the year up to
    ``last_month`` (its first day), counted from its launch if that was later. The
    season of a month is what the whole shop sold in that month of the year,
    against the year's monthly mean. Most products sell too few units a month to
    have a season of their own that stands out from chance. Later lines change
    nothing, and products without sales in that year get 0.

    The lines are summed by product and month first; the seasons are twelve rows.
    """
    last = F.lit(last_month)
    first = F.add_months(last, -11)
    month = month_start(F.col("order_date"))
    monthly = (
        delivered.where((month >= first) & (month <= last))
        .groupBy("product_id", month.alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    sold = monthly.groupBy("product_id").agg(F.sum("units").alias("units"), F.min("month").alias("since"))
    started = F.greatest(first, F.least("since", month_start(F.col("launch_date"))))
    levels = products.select("product_id", "launch_date").join(sold, "product_id", "left").select(
        "product_id", F.coalesce(F.col("units") / (F.months_between(last, started) + 1), F.lit(0.0)).alias("level")
    )
    by_month = monthly.groupBy(F.month("month").alias("of_year")).agg(F.sum("units").alias("units"))
    seasons = by_month.select("of_year", (F.col("units") / F.avg("units").over(Window.partitionBy())).alias("season"))
    ahead = F.explode(F.array(*(F.add_months(last, i) for i in range(1, months + 1))))
    return (
        levels.withColumn("month_start", ahead)
        .withColumn("of_year", F.month("month_start"))
        .join(F.broadcast(seasons), "of_year", "left")  # a month that no line of the year falls in has no season
        .select("product_id", "month_start", F.round(F.col("level") * F.coalesce("season", F.lit(1.0)), 2).alias("units"))
    )
