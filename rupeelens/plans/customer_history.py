"""Where each customer lived and since when, kept over successive customer exports.

Sales of a past month can then be told by the region in which the buyer lived
at that time. Every export holds all customers, so the present places are written
anew with each load; ended periods are only added, in a folder for the day on which
they ended.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rupeelens.operators.model import dim_customers
from rupeelens.sources.versions import MonthTables

PLACE = ["city", "state", "region"]
HISTORY = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("customer_id", *PLACE)]
    + [T.StructField(name, T.DateType()) for name in ("valid_from", "valid_to")]
)
_PRESENT = "present"


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer and period in one place, as of the last finished load; ``valid_to`` is null for the present place."""
    stored = MonthTables(spark, root)
    return stored.read("places", HISTORY)


def load_customer_export(spark: SparkSession, root: str, customers_raw: DataFrame, delivered_on: date) -> DataFrame:
    """Bring the history stored under ``root`` up to date from a full export and return it.

    A customer whose city, state or region differs from the present one starts a
    new period on ``delivered_on``; changes in other columns start none. Customers
    that the export lacks keep their present place. Loading an export again, after
    a stop or not, changes nothing. Exports must come in the order of their dates.
    """
    stored = MonthTables(spark, root)
    day = delivered_on.isoformat()
    latest = stored.read("places", HISTORY).agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and latest > delivered_on:
        raise ValueError(f"the export of {day} is older than the history, which reaches {latest}")

    load = stored.new_load()
    present = stored.read("places", HISTORY, [_PRESENT]).select("customer_id", F.struct(*PLACE).alias("old"), "valid_from")
    export = dim_customers(customers_raw).select("customer_id", F.struct(*PLACE).alias("new"))
    present.join(export, "customer_id", "full").write.parquet(f"{load}/_compared")
    compared = spark.read.parquet(f"{load}/_compared")

    moved = F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))
    starts = F.when(moved | F.col("old").isNull(), F.lit(delivered_on)).otherwise(F.col("valid_from"))
    now = compared.select("customer_id", F.coalesce("new", "old").alias("place"), starts.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    # A place that the same day's export brought and a corrected one replaces was never lived in.
    ended = compared.where(moved & (F.col("valid_from") < F.lit(delivered_on))).select(
        "customer_id", F.col("old").alias("place"), "valid_from", F.lit(delivered_on).alias("valid_to")
    )
    columns = ["customer_id", *(f"place.{c}" for c in PLACE), "valid_from", "valid_to"]
    ended = ended.select(*columns).unionByName(stored.read("places", HISTORY, [day]))
    parts = now.select(*columns).withColumn("order_month", F.lit(_PRESENT)).unionByName(ended.withColumn("order_month", F.lit(day)))
    paths = stored.write(parts, "places", load)
    return stored.commit(paths, {("places", _PRESENT), ("places", day)}).read("places", HISTORY)
