"""The streaming job, stopped and restarted part-way, ends with exactly the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from rupeelens.operators import model, reports, sales
from rupeelens.plans.star import Star
from rupeelens.schemas import CUSTOMERS_RAW, ORDER_ITEMS_RAW, ORDERS_RAW, PRODUCTS_RAW
from rupeelens.sources.raw import read_raw_table
from rupeelens.streaming import fact_table, run_order_streams, ticker_table, trend_table


def _split(df, parts, seed):
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_loses_nothing_and_doubles_nothing(spark, small_dir):
    base = tempfile.mkdtemp(prefix="streams-")
    items_dir, orders_dir, out = (os.path.join(base, p) for p in ("items", "orders", "out"))
    items = _split(read_raw_table(spark, small_dir, "order_items_raw"), 4, 5)
    orders = _split(read_raw_table(spark, small_dir, "orders_raw"), 4, 9)
    products = read_raw_table(spark, small_dir, "products_raw")
    customers = read_raw_table(spark, small_dir, "customers_raw")
    # Lines arrive first; their headers only in the second run.
    for part in items[:3]:
        part.write.mode("append").parquet(items_dir)
    orders[0].write.mode("append").parquet(orders_dir)
    run_order_streams(spark, items_dir, orders_dir, products, customers, out)
    for part in orders[1:]:
        part.write.mode("append").parquet(orders_dir)
    items[3].write.mode("append").parquet(items_dir)
    outputs = run_order_streams(spark, items_dir, orders_dir, products, customers, out)

    star = Star.from_path(spark, small_dir)
    assert _sorted(fact_table(spark, outputs)) == _sorted(star.lines)
    assert _sorted(trend_table(spark, outputs)) == _sorted(sales.monthly_trend(star.delivered))
    assert _sorted(ticker_table(spark, outputs)) == _sorted(reports.recent_orders(star.enriched_delivered))
    assert model.delivered(fact_table(spark, outputs)).count() == star.delivered.count()


def test_no_line_has_met_its_header(spark, small_dir):
    base = tempfile.mkdtemp(prefix="streams-")
    read_raw_table(spark, small_dir, "order_items_raw").limit(20).write.parquet(f"{base}/items")
    orders = read_raw_table(spark, small_dir, "orders_raw").limit(5).withColumn("order_id", F.concat(F.lit("other"), "order_id"))
    orders.write.parquet(f"{base}/orders")
    lookups = (read_raw_table(spark, small_dir, name) for name in ("products_raw", "customers_raw"))
    outputs = run_order_streams(spark, f"{base}/items", f"{base}/orders", *lookups, f"{base}/out", state_partitions=2)
    for table in (fact_table, trend_table, ticker_table):
        assert table(spark, outputs).collect() == []


def test_rows_are_remembered_as_tables_not_in_a_state_store(spark):
    # Made-up orders: O1 and its line come twice, O2 comes after its line, and nobody sells P9.
    base = tempfile.mkdtemp(prefix="streams-")
    products = spark.createDataFrame([("P1", "Mixer", "Kitchen", None, None, None, None, "2024-01-01")], PRODUCTS_RAW)
    customers = spark.createDataFrame([("C1", *[None] * 9)], CUSTOMERS_RAW)

    def arrive(orders, items):
        rows = [(f"O{n}", "C1", f"2026-0{n}-01", "Website", "UPI", "Delivered", None) for n in orders]
        spark.createDataFrame(rows, ORDERS_RAW).coalesce(1).write.mode("append").parquet(f"{base}/orders")
        rows = [(f"I{n}", f"O{order}", product, 1, None, None) for n, order, product in items]
        spark.createDataFrame(rows, ORDER_ITEMS_RAW).coalesce(1).write.mode("append").parquet(f"{base}/items")
        outputs = run_order_streams(spark, f"{base}/items", f"{base}/orders", products, customers, f"{base}/out")
        return sorted((r.order_item_id, r.order_id, r.order_date.month) for r in fact_table(spark, outputs).collect())

    assert arrive([1], [(1, 1, "P1"), (2, 2, "P1"), (3, 1, "P9")]) == [("I1", "O1", 1)]
    assert arrive([1], [(1, 1, "P1"), (2, 2, "P1")]) == [("I1", "O1", 1)]
    assert arrive([2], []) == [("I1", "O1", 1), ("I2", "O2", 2)]
    assert not os.path.exists(f"{base}/out/_checkpoint/state")


def test_a_batch_writes_fact_and_waiting_lines_in_one_go(spark, small_dir):
    base = tempfile.mkdtemp(prefix="streams-")
    for name in ("order_items_raw", "orders_raw"):
        read_raw_table(spark, small_dir, name).limit(500).write.parquet(f"{base}/{name}")
    lookups = (read_raw_table(spark, small_dir, name) for name in ("products_raw", "customers_raw"))
    outputs = run_order_streams(spark, f"{base}/order_items_raw", f"{base}/orders_raw", *lookups, f"{base}/out")
    stored = spark.read.parquet(outputs.fact)
    assert stored.where("met = 'true'").count() == fact_table(spark, outputs).count() > 0
    assert stored.count() == stored.select("order_item_id").distinct().count()
    assert not os.path.exists(f"{base}/out/waiting_lines")
