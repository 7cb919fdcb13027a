"""One dominant customer changes no result of the customer join."""

from pyspark.sql import functions as F

from rupeelens.operators import model


def test_dominant_customer_joins_like_any_other(spark):
    # Made-up lines: one customer holds a third of the rows, one is unknown, one line has no customer.
    customer = F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.format_string("C%02d", F.col("id") % 50))
    lines = spark.range(3000).select(F.col("id").alias("line"), customer.alias("customer_id"), F.lit("P").alias("product_id"))
    lines = lines.unionByName(spark.createDataFrame([(9998, "X", "P"), (9999, None, "P")], "line long, customer_id string, product_id string"))
    columns = {c: F.lit(c) for c in ("full_name", "gender", "age", "city", "state", "region")}
    customers = lines.where("line < 3000").select("customer_id").distinct().withColumns(columns)
    products = spark.createDataFrame([("P", "n", "c", "s", "b")], "product_id string, product_name string, category string, sub_category string, brand string")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = model.sales_enriched(lines, products, customers).groupBy("customer_id").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    counts = {r["customer_id"]: r["count"] for r in found}
    assert counts.pop("HOT") == 1000
    assert set(counts.values()) == {40} and len(counts) == 50
