"""Daily deliveries: the stored sales fact brought up to date without rebuilding it.

A delivery holds new and corrected order headers and lines. Its rows replace
stored ones with the same id, and a corrected order changes all its lines, those
of earlier deliveries included. Only the months with changed lines are written
again. Headers are stored too, and lines whose order or product is still
unknown wait for a later delivery.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.functions.dates import year_month
from rupeelens.operators.cleaning import dedup_by_key
from rupeelens.operators.model import clean_items, clean_orders, price_lines
from rupeelens.schemas import FACT_LINE_COLUMNS, FACT_LINES, MONEY
from rupeelens.sources.versions import MonthTables

_HEADER = ["order_id", "customer_id", "order_date", "channel", "payment_method", "order_status", "shipping_cost"]
_ITEM = ["order_item_id", "order_id", "product_id", "quantity", "discount_pct", "unit_price"]
_HEADERS = FACT_LINES.__class__([FACT_LINES[name] for name in _HEADER])
_ITEMS = FACT_LINES.__class__([FACT_LINES[name] for name in _ITEM])
_NO_MONTH = "none"


def _month() -> Column:
    return F.coalesce(year_month(F.col("order_date")), F.lit(_NO_MONTH))


def _months(df: DataFrame) -> set[str]:
    """The months of some rows: a few hundred at most, whatever the number of rows."""
    return {row[0] for row in df.select(_month()).distinct().collect()}


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The fact as of the last finished load, without fact_id."""
    return MonthTables(spark, root).read("fact", FACT_LINES)


def load_delivery(spark: SparkSession, root: str, orders_raw: DataFrame, items_raw: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Merge a delivery into the fact stored under ``root`` and return the fact.

    Running it again with the same delivery, after a stop or not, gives the same
    fact: readers see the state before or after a load, never one in between.
    """
    stored = MonthTables(spark, root)
    load = stored.new_load()

    def kept(df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result that several steps use."""
        df.write.parquet(f"{load}/_{name}")
        return spark.read.schema(df.schema).parquet(f"{load}/_{name}")

    orders = kept(clean_orders(orders_raw), "orders")
    delivered = clean_items(items_raw)
    waiting = stored.read("waiting", _ITEMS).join(delivered, "order_item_id", "left_anti")
    items = kept(delivered.unionByName(waiting), "items")
    costs = dedup_by_key(products_raw, ["product_id"]).select("product_id", F.col("cost_price").cast(MONEY))

    all_headers, fact = stored.read("headers", _HEADERS), stored.read("fact", FACT_LINES)
    # A line is stored in the month of its order, so no other month holds lines of the corrected orders.
    corrected_months = _months(all_headers.join(orders, "order_id", "left_semi"))
    of_orders = stored.read("fact", FACT_LINES, corrected_months)
    # Lines may come later than their order.
    earlier = all_headers.join(orders, "order_id", "left_anti").join(items, "order_id", "left_semi")
    new = price_lines(items.join(orders.unionByName(earlier), "order_id").join(costs, "product_id")).select(*FACT_LINE_COLUMNS)
    not_replaced = of_orders.join(items, "order_item_id", "left_anti")
    corrected = not_replaced.drop(*_HEADER[1:]).join(orders, "order_id").select(*FACT_LINE_COLUMNS)
    changed = kept(new.unionByName(corrected), "changed")

    old = [of_orders.join(orders, "order_id", "left_semi"), fact.join(items, "order_item_id", "left_semi")]
    months = _months(changed).union(*map(_months, old))
    same = stored.read("fact", FACT_LINES, months).join(items, "order_item_id", "left_anti").join(orders, "order_id", "left_anti")
    paths = stored.write(changed.unionByName(same).withColumn("order_month", _month()), "fact", load)

    header_months = _months(orders) | corrected_months
    same_headers = stored.read("headers", _HEADERS, header_months).join(orders, "order_id", "left_anti")
    paths |= stored.write(orders.unionByName(same_headers).withColumn("order_month", _month()), "headers", load)

    still_waiting = items.join(changed, "order_item_id", "left_anti")
    paths |= stored.write(still_waiting.withColumn("order_month", F.lit(_NO_MONTH)), "waiting", load)

    replaced = {("fact", month) for month in months} | {("headers", month) for month in header_months} | {("waiting", _NO_MONTH)}
    return stored.commit(paths, replaced).read("fact", FACT_LINES)
