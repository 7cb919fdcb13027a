"""Structured Streaming: keep the sales fact, monthly trend and order ticker current.

Order lines and order headers arrive as files of one stream, in any order and
batching; a line may arrive long before or after its header, and the same
row may arrive twice. The catalogue and the customer table are fixed
lookups.

* A header may arrive at any time, so every header and every line without one
  has to be remembered for good. Headers are kept as a table, waiting lines beside
  those of the fact (``met=false``), and each micro-batch is joined with them as a
  whole. Writing every row into a state store instead, one by one, took most of
  the stream's time.
* Ids seen before are dropped in the same pass that removes repeated rows, and
  fact and waiting lines are written in one go, so lines are dealt out only by
  line, by order and by month.
* Where a repeated id carries a different row, the row of the earlier batch
  stays (it is already in the fact), and the least row within a batch.
* Each micro-batch reads what the batches before it wrote and writes its own
  folders ``batch=<id>``, replaced on a retry, so a restart from the checkpoint
  loses no line and doubles none.
* Every batch reads the stored ids once. Larger batches (``files_per_batch``)
  keep that cost low as the history grows.
* The monthly trend recomputes only the months a batch touched, from the
  fact written so far, and replaces those months (dynamic partition
  overwrite): back-filled orders update their own month.
* The ticker keeps the 60 latest delivered lines: each batch merges its
  candidates with the previous version and writes a new version.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rupeelens.config import AS_OF, DELIVERED
from rupeelens.functions.dates import year_month
from rupeelens.operators import model, reports, sales
from rupeelens.operators.cleaning import dedup_by_key
from rupeelens.schemas import FACT_LINE_COLUMNS, FACT_LINES, MONEY, ORDER_ITEMS_RAW, ORDERS_RAW

_HEADER = ["order_id", "customer_id", "order_date", "channel", "payment_method", "order_status", "shipping_cost"]
_LINE = ["order_item_id", "order_id", "product_id", "quantity", "discount_pct", "unit_price"]
TREND_SCHEMA = "orders bigint, revenue decimal(18,2), profit decimal(18,2), profit_margin_pct double, year_month string"
TICKER_SIZE = 60
_LINES_STORED = StructType([*FACT_LINES.fields]).add("batch", "long").add("met", "boolean").add("order_month", "string")
_HEADERS_STORED = StructType([FACT_LINES[name] for name in _HEADER]).add("batch", "long")


def arriving_rows(spark: SparkSession, items_source: str, orders_source: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of raw rows, each either an order ``line`` or an order ``header``."""

    def rows(source: str, schema: StructType, name: str) -> DataFrame:
        files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        return files.select(F.struct(*schema.fieldNames()).alias(name))

    lines = rows(items_source, ORDER_ITEMS_RAW, "line")
    return lines.unionByName(rows(orders_source, ORDERS_RAW, "header"), allowMissingColumns=True)


@dataclass
class OrderStreamOutputs:
    """Where the streaming job keeps its tables and its progress."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_lines"

    @property
    def headers(self) -> str:
        return f"{self.root}/order_headers"

    @property
    def trend(self) -> str:
        return f"{self.root}/monthly_trend"

    @property
    def ticker(self) -> str:
        return f"{self.root}/recent_orders"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class _BatchWriter:
    """The ``foreachBatch`` handler: fact, trend and ticker updates, each idempotent per batch."""

    def __init__(self, out: OrderStreamOutputs, products_raw: DataFrame, products: DataFrame, customers: DataFrame):
        self.out = out
        self.costs = dedup_by_key(products_raw, ["product_id"]).select("product_id", F.col("cost_price").cast(MONEY))
        self.products = products
        self.customers = customers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            model.price_lines(self._joined(spark, batch, batch_id))
            .select(*FACT_LINE_COLUMNS, "met", year_month(F.col("order_date")).alias("order_month"))
            .hint("rebalance", "order_month")
            .write.mode("overwrite")
            .partitionBy("met", "order_month")
            .parquet(f"{self.out.fact}/batch={batch_id}")
        )
        fact = _written(spark, self.out.fact, _LINES_STORED).where("met")
        written = fact.where(F.col("batch") == batch_id)
        self._update_trend(fact, written)
        self._update_ticker(spark, written, batch_id)

    def _joined(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """New and waiting lines with their header and cost; ``met`` tells whether the header has arrived."""
        known = _written(spark, self.out.headers, _HEADERS_STORED).where(F.col("batch") < batch_id)
        headers = model.clean_orders(batch.where("header is not null").select("header.*").where("order_id is not null"))
        headers = headers.join(known.select("order_id"), "order_id", "left_anti")
        headers.write.mode("overwrite").parquet(f"{self.out.headers}/batch={batch_id}")
        known = _written(spark, self.out.headers, _HEADERS_STORED).where(F.col("batch") <= batch_id)

        stored = _written(spark, self.out.fact, _LINES_STORED).where(F.col("batch") < batch_id)
        waiting = stored.where(~F.col("met") & (F.col("batch") == batch_id - 1))
        seen = stored.where("met").unionAll(waiting).select("order_item_id", F.lit(False).alias("new"))
        arrived = batch.where("line is not null").select("line.*", F.lit(True).alias("new"))
        # Of each id the least row is kept: one seen before, if there is any.
        order = ["new", *(c for c in ORDER_ITEMS_RAW.fieldNames() if c != "order_item_id")]
        lines = dedup_by_key(arrived.unionByName(seen, allowMissingColumns=True), ["order_item_id"], order).where("new")
        # A line without order or of an unknown product never enters the fact.
        lines = model.repair_items(lines).where("order_id is not null")
        lines = lines.select(*_LINE).unionAll(waiting.select(*_LINE)).join(self.costs, "product_id")
        return lines.join(known.drop("batch").withColumn("met", F.lit(True)), "order_id", "left").fillna(False, ["met"])

    def _update_trend(self, fact: DataFrame, written: DataFrame) -> None:
        touched = [
            r.order_month
            for r in written.where(F.col("order_status") == DELIVERED).select("order_month").distinct().collect()
        ]
        if not touched:
            return
        trend = sales.monthly_trend(model.delivered(fact.where(F.col("order_month").isin(touched)), DELIVERED))
        (
            trend.select("orders", "revenue", "profit", "profit_margin_pct", "year_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year_month")
            .parquet(self.out.trend)
        )

    def _update_ticker(self, spark: SparkSession, written: DataFrame, batch_id: int) -> None:
        lines = model.delivered(written.select(*FACT_LINE_COLUMNS), DELIVERED)
        previous = _latest_ticker(spark, self.out.ticker, before=batch_id)
        if previous is not None:
            size, oldest = previous.agg(F.count("*"), F.min("order_date")).first()
            if size == TICKER_SIZE and oldest is not None:
                lines = lines.where(F.col("order_date") >= oldest)  # earlier ones can't enter a full ticker
        candidates = model.sales_enriched(lines, self.products, self.customers).select(
            "order_item_id", "order_id", "order_date", "city", "category", "sales_amount", "channel"
        )
        if previous is not None:
            candidates = candidates.unionByName(previous)
        top = (
            candidates.dropDuplicates(["order_item_id"])
            .orderBy(F.desc("order_date"), F.asc("order_item_id"))
            .limit(TICKER_SIZE)
        )
        top.coalesce(1).write.mode("overwrite").parquet(f"{self.out.ticker}/version={batch_id}")


def _latest_ticker(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    latest = versions.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return versions.where(F.col("version") == latest).drop("version")


def run_order_streams(
    spark: SparkSession,
    items_source: str,
    orders_source: str,
    products_raw: DataFrame,
    customers_raw: DataFrame,
    out_root: str,
    as_of: date = AS_OF,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> OrderStreamOutputs:
    """Process every file now in the two sources, then stop (restartable from its checkpoint).

    ``state_partitions`` sets how many partitions the joins of a batch are
    split into when the stream first starts (later restarts keep the number
    stored in the checkpoint); by default the session's shuffle partitions.
    """
    out = OrderStreamOutputs(out_root)
    # Every batch reads the lookups; they are cleaned once.
    products = model.dim_products(products_raw).persist()
    customers = model.dim_customers(customers_raw, as_of).persist()
    stream = arriving_rows(spark, items_source, orders_source, files_per_batch)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (
            stream.writeStream.foreachBatch(_BatchWriter(out, products_raw, products, customers))
            .option("checkpointLocation", out.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        products.unpersist()
        customers.unpersist()
    return out


def _written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that the stream keeps, empty as long as no batch had rows for it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # known to be empty when it is planned


def fact_table(spark: SparkSession, out: OrderStreamOutputs) -> DataFrame:
    """The fact lines written so far; none before the first line has met its header."""
    return _written(spark, out.fact, _LINES_STORED).where("met").select(*FACT_LINE_COLUMNS)


def trend_table(spark: SparkSession, out: OrderStreamOutputs) -> DataFrame:
    """The monthly delivered trend kept by the stream."""
    return (
        _written(spark, out.trend, TREND_SCHEMA)
        .select("year_month", "orders", "revenue", "profit", "profit_margin_pct")
        .orderBy("year_month")
    )


def ticker_table(spark: SparkSession, out: OrderStreamOutputs) -> DataFrame:
    """The latest delivered lines for the ticker, with positions."""
    latest = _latest_ticker(spark, out.ticker)
    if latest is None:
        latest = spark.createDataFrame(
            [],
            "order_item_id string, order_id string, order_date date, city string, category string, "
            "sales_amount decimal(18,2), channel string",
        )
    return reports.recent_orders(latest, TICKER_SIZE)
