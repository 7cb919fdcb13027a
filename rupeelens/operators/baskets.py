"""Products bought together in one order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.operators.model import STAR_SQL


def bought_together(delivered: DataFrame, top: int = 5, block: int = 200) -> DataFrame:
    """For every product, the ``top`` others that share most orders with it.

    A product counts once per order. ``baskets`` is the number of orders with
    both products; ``lift`` compares it with what chance would give. Ties go to
    the smaller companion_id, and a product that never shares an order has no row.

    Pairs are made from blocks of at most ``block`` products of an order, each
    pair of blocks in a row of its own. So an order with very many products is
    dealt over many tasks, and no row holds more than two blocks. Each pair is
    counted once, whole, and turned around only after counting.
    """
    lines = delivered.where("product_id is not null and order_id is not null")
    products = lines.select("order_id", "product_id").distinct()
    in_order = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id")) - 1
    blocks = (
        products.withColumn("block", F.floor(in_order / block))
        .groupBy("order_id", "block")
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .withColumn("blocks", F.max("block").over(Window.partitionBy("order_id")))
    )
    # Most orders are one block, and their pairs need no join.
    within = blocks.select(F.col("products").alias("left"), F.col("products").alias("right"))
    large = blocks.where("blocks > 0").select("order_id", "block", "products")
    later = large.select("order_id", F.col("block").alias("later"), F.col("products").alias("right"))
    across = large.withColumnRenamed("products", "left").join(later, "order_id").where("later > block").select("left", "right")
    pairs = (
        within.where(F.size("left") > 1)
        .unionByName(across)
        .select(F.explode("left").alias("a"), "right")
        .select("a", F.explode("right").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )
    both = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    turned = pairs.select(both.alias("p"), "baskets").select(F.col("p.x").alias("product_id"), F.col("p.y").alias("companion_id"), "baskets")
    best = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "companion_id")
    ranked = turned.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    held = products.groupBy("product_id").agg(F.count("*").alias("n"))
    all_baskets = products.agg(F.count_distinct("order_id").alias("all_baskets"))  # one row
    companions = held.select(F.col("product_id").alias("companion_id"), F.col("n").alias("m"))
    lift = F.col("baskets").cast("double") * F.col("all_baskets") / (F.col("n").cast("double") * F.col("m"))
    return (
        ranked.join(held, "product_id")
        .join(companions, "companion_id")
        .join(F.broadcast(all_baskets))
        .select("product_id", "rank", "companion_id", "baskets", lift.alias("lift"))
    )


# --- reference SQL (DuckDB, over the raw tables) --------------------------

BOUGHT_TOGETHER_SQL = STAR_SQL + """
, basket AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE order_status = 'Delivered'),
held AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS baskets
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY baskets DESC, companion_id) AS rank FROM pair)
SELECT r.product_id, CAST(r.rank AS INT) AS rank, r.companion_id, r.baskets,
       CAST(r.baskets AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM basket) / (CAST(p.n AS DOUBLE) * c.n) AS lift
FROM ranked r JOIN held p ON p.product_id = r.product_id JOIN held c ON c.product_id = r.companion_id
WHERE r.rank <= 5"""
