"""Batch jobs: ETL into the warehouse, BI export, exploratory datasets, dashboard.

Each job builds what it needs from the raw exports, writes its outputs with
replace semantics (a rerun, or a run after a stop part-way, leaves exactly
one complete copy) and returns a small DataFrame describing what it wrote.
Outputs go under the warehouse root of the session unless a root is given.

The export, the exploratory datasets and the dashboard also take the folder of
a star that the ETL loaded as their source. They then read its tables instead of
building and staging the star once more.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.config import AS_OF
from rupeelens.operators import cohort, model, quality, reports, rfm, sales
from rupeelens.plans.star import Star
from rupeelens.schemas import DIM_CUSTOMERS_BI, FACT_COLUMNS, FACT_SALES_STORED, STAR_SCHEMAS
from rupeelens.sources.csv import read_csv_table, write_csv_table
from rupeelens.sources.exports import read_raw_exports
from rupeelens.sources.fact import read_fact, write_fact
from rupeelens.sources.raw import RawTables
from rupeelens.sources.warehouse import is_committed, read_table, warehouse_root, write_table

STAR_TABLES = ("dim_customers", "dim_products", "dim_date", "dim_channel", "fact_sales")


def _manifest(counts: dict[str, DataFrame]) -> DataFrame:
    return quality.model_manifest(counts)


def _prepared_star(spark: SparkSession, source_dir: str, root: str, as_of: date, numbered: bool = False) -> Star:
    """The star loaded in ``source_dir``, or else one built from the raw exports there and staged under ``root``."""
    if is_committed(spark, "fact_sales", source_dir):
        return Star.from_warehouse(spark, source_dir, as_of=as_of)
    return Star.from_path(spark, source_dir, as_of=as_of).staged(f"{root}/_stage", numbered)


def load_star(star: Star, root: str) -> dict[str, DataFrame]:
    """Write the five star tables under ``root`` and return them read back.

    The fact is written first: its surrogate key needs a global rank, and the
    calendar is then derived from the written fact instead of recomputing
    the joins.
    """
    spark = star.spark
    write_fact(star.fact_sales, root)
    fact = read_fact(spark, root)
    built = {
        "dim_customers": star.dim_customers,
        "dim_products": star.dim_products,
        "dim_date": model.dim_date(fact),
        "dim_channel": star.dim_channel,
    }
    for name, df in built.items():
        write_table(df, name, root)
    schemas = dict(STAR_SCHEMAS, fact_sales=FACT_SALES_STORED)
    return {
        name: read_table(spark, name, root, schemas[name]).select(*STAR_SCHEMAS[name].fieldNames())
        for name in STAR_TABLES
    }


def warehouse_etl(spark: SparkSession, source_dir: str, root: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Read the raw exports, load the star schema, export clean CSVs and log quality.

    Returns one row per star table with the rows written and its role.
    """
    root = root or f"{warehouse_root(spark)}/warehouse"
    return _manifest(_load_and_log(Star.from_path(spark, source_dir, as_of=as_of), root))


def _load_and_log(star: Star, root: str) -> dict[str, DataFrame]:
    """Load the star under ``root`` with its CSV copies and the quality log; return the stored tables."""
    tables = load_star(star, root)
    raw = star.raw
    log = quality.quality_report(raw.customers, raw.products, raw.orders, raw.items)
    write_table(log.coalesce(1), "quality_log", root)
    for name, df in tables.items():
        write_csv_table(df, f"{root}/csv/{name}")
    return tables


def csv_warehouse_etl(spark: SparkSession, exports: str, root: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """The ETL from CSV exports: parse them once, load the star schema and log quality.

    ``exports`` holds ``customers_raw.csv``, ``products_raw.csv``, ``orders_raw.csv``
    and ``order_items_raw.csv``. Returns the loaded lines with their product and
    customer attributes.
    """
    root = root or f"{warehouse_root(spark)}/csv_warehouse"
    parsed = {}
    for name, df in read_raw_exports(spark, exports)._asdict().items():
        write_table(df, f"_parsed_{name}", root)
        parsed[name] = read_table(spark, f"_parsed_{name}", root, df.schema)
    tables = _load_and_log(Star(spark, RawTables(**parsed), as_of=as_of), root)
    return model.sales_enriched(tables["fact_sales"].drop("fact_id"), tables["dim_products"], tables["dim_customers"])


def bi_export(spark: SparkSession, source_dir: str, root: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Write the star for the reporting tool as headered CSVs, customers with their RFM snapshot.

    Returns (and writes beside the files) the table overview: rows written and role.
    """
    root = root or f"{warehouse_root(spark)}/bi_export"
    star = _prepared_star(spark, source_dir, root, as_of, numbered=True)
    scored = rfm.rfm_quantile(rfm.rfm_metrics(star.delivered, as_of))
    outputs = {
        "dim_customers": (rfm.customer_rfm_snapshot(star.dim_customers, scored), DIM_CUSTOMERS_BI),
        "dim_products": (star.dim_products, STAR_SCHEMAS["dim_products"]),
        "dim_date": (star.dim_date, STAR_SCHEMAS["dim_date"]),
        "dim_channel": (star.dim_channel, STAR_SCHEMAS["dim_channel"]),
        "fact_sales": (star.fact_sales.select(*FACT_COLUMNS), STAR_SCHEMAS["fact_sales"]),
    }
    written = {}
    for name, (df, schema) in outputs.items():
        path = f"{root}/{name}"
        write_csv_table(df, path)
        written[name] = read_csv_table(spark, path, schema)
    overview = _manifest(written)
    write_csv_table(overview.coalesce(1), f"{root}/table_overview")
    return read_csv_table(spark, f"{root}/table_overview", "table_name string, row_count bigint, role string")


def eda_datasets(star: Star) -> dict[str, DataFrame]:
    """The six chart datasets and the summary of the exploratory report."""
    delivered = star.delivered
    return {
        "monthly_revenue": reports.monthly_revenue_filled(delivered),
        "category_performance": sales.category_profitability(delivered, star.dim_products).drop("margin_pct"),
        "channel_mix": reports.channel_mix(delivered),
        "top_products": reports.top_product_names(delivered, star.dim_products, 10),
        "rfm_segments": rfm.rfm_segment_summary(rfm.rfm_quantile(rfm.rfm_metrics(delivered, star.as_of))),
        "cohort_retention": cohort.cohort_matrix(delivered, 12, 12),
        "summary": reports.eda_summary(star.lines, star.dim_customers),
    }


def eda_chart_datasets(spark: SparkSession, source_dir: str, root: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Compute and write the seven exploratory datasets; one row per dataset with its row count."""
    root = root or f"{warehouse_root(spark)}/eda"
    star = _prepared_star(spark, source_dir, root, as_of)
    parts = []
    for name, df in eda_datasets(star).items():
        write_table(df.coalesce(1), name, root)
        parts.append(
            read_table(spark, name, root).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("dataset"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_document(star: Star, company: str = "Online Store", currency: str = "INR") -> DataFrame:
    """The dashboard's nested JSON document as one row with one ``document`` column.

    Every part is a bounded result (slices x months, top lists, a sample of
    at most 40 buyers per segment, a 10 x 10 grid), so nesting them costs a
    few kilobytes whatever the size of the data.
    """
    known = star.dim_customers.select("customer_id")
    buyers = rfm.rfm_metrics(star.delivered, star.as_of).join(known, "customer_id")
    scored = rfm.rfm_quantile(buyers)  # the buyers that the KPIs count

    def nested(df: DataFrame, sort_key, fields: list[str], key: str = "channel") -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct(sort_key.alias("_k"), *[F.col(c) for c in fields])))
        return df.groupBy(key).agg(
            F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in fields])).alias("items")
        )

    kpi_rows = reports.kpis_by_channel(star.lines, customers=known)
    kpis = kpi_rows.select("channel", F.struct(*[c for c in kpi_rows.columns if c != "channel"]).alias("kpis"))
    trend = nested(reports.monthly_trend_by_channel(star.delivered, customers=known), F.col("month"), ["month", "revenue", "profit", "orders"])
    cats = nested(
        reports.category_by_channel(star.delivered_by("channel", "category")), -F.col("revenue"), ["category", "revenue", "profit", "margin_pct"]
    )
    tops = nested(
        reports.top_products_by_channel(star.delivered_by("channel", "product_name", "category"), 8), F.col("rank"), ["product_name", "category", "revenue", "units"]
    )
    regions = nested(reports.region_by_channel(star.delivered_by("channel")), -F.col("revenue"), ["region", "revenue"])
    per_slice = (
        kpis.join(trend.withColumnRenamed("items", "monthly_trend"), "channel", "left")
        .join(cats.withColumnRenamed("items", "category_performance"), "channel", "left")
        .join(tops.withColumnRenamed("items", "top_products"), "channel", "left")
        .join(regions.withColumnRenamed("items", "region_performance"), "channel", "left")
    )
    channels = per_slice.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "channel",
                    F.struct(
                        "kpis",
                        F.coalesce("monthly_trend", F.array()).alias("monthly_trend"),
                        F.coalesce("category_performance", F.array()).alias("category_performance"),
                        F.coalesce("top_products", F.array()).alias("top_products"),
                        F.coalesce("region_performance", F.array()).alias("region_performance"),
                    ),
                )
            )
        ).alias("v")
    )

    def listed(df: DataFrame, sort_key, fields: list[str]) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct(sort_key.alias("_k"), *[F.col(c) for c in fields])))
        return df.agg(F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in fields])).alias("v"))

    mix = listed(reports.channel_mix(star.delivered_by("channel")), -F.col("revenue"), ["channel", "revenue", "share_pct"])
    segments = listed(rfm.rfm_segment_summary(scored), F.col("rfm_segment"), ["rfm_segment", "customers", "avg_monetary"])
    scatter = listed(
        rfm.rfm_stratified_sample(scored, 40, 42),
        F.col("customer_id"),
        ["recency_days", "frequency", "monetary", "rfm_segment"],
    )
    ticker = listed(
        reports.recent_orders(star.enriched_delivered, 60),
        F.col("position"),
        ["order_id", "order_date", "city", "category", "amount", "channel"],
    )
    grid = cohort.cohort_retention(star.delivered_by("order_date"), 10, 10)
    rows = grid.groupBy("cohort_month").agg(
        F.first("cohort_size").alias("size"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("month_index", "retention_pct"))), lambda x: x["retention_pct"]
        ).alias("row"),
        F.sort_array(F.collect_list("month_index")).alias("months"),
    )
    retention = rows.agg(
        F.sort_array(F.collect_list(F.struct("cohort_month", "row", "size", "months"))).alias("_r")
    ).select(
        F.struct(
            F.transform("_r", lambda x: x["cohort_month"]).alias("cohorts"),
            F.coalesce(F.try_element_at("_r", F.lit(1))["months"], F.array()).alias("months"),
            F.transform("_r", lambda x: x["row"]).alias("matrix"),
            F.transform("_r", lambda x: x["size"]).alias("cohort_sizes"),
        ).alias("v")
    )
    meta = reports.date_coverage(star.lines).select(
        F.struct(
            F.lit(company).alias("company"),
            F.lit(currency).alias("currency"),
            F.col("date_range"),
            F.lit(star.as_of.isoformat()).alias("generated_for"),
        ).alias("v")
    )
    parts = {
        "channels": channels,
        "channel_mix": mix,
        "rfm_segments": segments,
        "rfm_scatter": scatter,
        "recent_orders": ticker,
        "cohort_retention": retention,
        "meta": meta,
    }
    order = list(parts)
    docs = None
    for key, df in parts.items():
        part = df.select(
            F.lit(order.index(key)).alias("i"),
            F.lit(key).alias("key"),
            F.to_json("v", {"ignoreNullFields": "false"}).alias("json"),
        )
        docs = part if docs is None else docs.unionByName(part)
    entries = F.sort_array(F.collect_list(F.struct("i", "key", "json")))
    return docs.agg(
        F.concat(
            F.lit("{"),
            F.array_join(F.transform(entries, lambda e: F.concat(F.lit('"'), e["key"], F.lit('":'), e["json"])), ","),
            F.lit("}"),
        ).alias("document")
    )


def dashboard_payload(spark: SparkSession, source_dir: str, root: str | None = None, as_of: date = AS_OF) -> DataFrame:
    """Assemble the dashboard document, write it as one JSON text file and return it."""
    root = root or f"{warehouse_root(spark)}/dashboard"
    star = _prepared_star(spark, source_dir, root, as_of).with_sums(root)
    doc = dashboard_document(star)
    doc.coalesce(1).write.mode("overwrite").text(f"{root}/dashboard_data")
    return spark.read.text(f"{root}/dashboard_data").select(F.col("value").alias("document"))


STEPS = ("warehouse_etl", "bi_export", "eda_chart_datasets", "dashboard_payload")


def full_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: date = AS_OF, resume: bool = False
) -> DataFrame:
    """Run ETL, BI export, exploratory datasets and dashboard in order.

    The later steps read the star that the ETL loaded. Every step replaces its
    outputs and is then entered in the record of its
    run. A new run starts a new record, so nothing an earlier run finished
    counts for it. With ``resume`` the last run is taken up where it stopped,
    if it stopped over the same source; otherwise a new one starts. Returns
    (step, status, outputs).
    """
    root = root or f"{warehouse_root(spark)}/refresh"
    jobs = {
        "warehouse_etl": warehouse_etl,
        "bi_export": bi_export,
        "eda_chart_datasets": eda_chart_datasets,
        "dashboard_payload": dashboard_payload,
    }
    run = _stopped_run(spark, root, source_dir) if resume else None
    if run is None:
        run = uuid.uuid4().hex
        _record(spark, root, "_run/started", [(run, source_dir, 0)])
    ledger = []
    for step in STEPS:
        if run in (r["run"] for r in _recorded(spark, root, f"_run/{step}")):
            ledger.append((step, "skipped", None))
            continue
        source = source_dir if step == "warehouse_etl" else f"{root}/warehouse_etl"
        outputs = jobs[step](spark, source, f"{root}/{step}", as_of).count()
        _record(spark, root, f"_run/{step}", [(run, source_dir, outputs)])
        ledger.append((step, "done", outputs))
    return spark.createDataFrame(ledger, "step string, status string, outputs long")


def _record(spark: SparkSession, root: str, name: str, rows: list[tuple]) -> None:
    write_table(spark.createDataFrame(rows, "run string, source string, outputs long").coalesce(1), name, root)


def _recorded(spark: SparkSession, root: str, name: str) -> list:
    """The one record of a step, or none if it was never finished."""
    return read_table(spark, name, root).collect() if is_committed(spark, name, root) else []


def _stopped_run(spark: SparkSession, root: str, source_dir: str) -> str | None:
    """The last run, unless it finished or read another source."""
    last = [r["run"] for r in _recorded(spark, root, "_run/started") if r["source"] == source_dir]
    finished = [r["run"] for r in _recorded(spark, root, f"_run/{STEPS[-1]}")]
    return last[0] if last and last != finished else None


# --- reference SQL (DuckDB, over the raw tables) --------------------------
# The rows the jobs return: the BI overview counts the same five tables as
# the model manifest, and the exploratory job counts its seven datasets.


def _eda_sql() -> str:
    from rupeelens.operators.cohort import COHORT_MATRIX_SQL
    from rupeelens.operators.model import STAR_SQL
    from rupeelens.operators.reports import MONTHLY_REVENUE_FILLED_SQL, TOP_PRODUCT_NAMES_SQL
    from rupeelens.operators.rfm import RFM_SEGMENT_SUMMARY_SQL
    from rupeelens.operators.sales import CATEGORY_PROFITABILITY_SQL

    parts = {
        "monthly_revenue": MONTHLY_REVENUE_FILLED_SQL,
        "category_performance": CATEGORY_PROFITABILITY_SQL,
        "channel_mix": STAR_SQL + "SELECT DISTINCT channel FROM delivered",
        "top_products": TOP_PRODUCT_NAMES_SQL,
        "rfm_segments": RFM_SEGMENT_SUMMARY_SQL,
        "cohort_retention": COHORT_MATRIX_SQL,
    }
    selects = [f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in parts.items()]
    selects.append("SELECT 'summary' AS dataset, CAST(1 AS BIGINT) AS row_count")
    return "\nUNION ALL\n".join(selects)


EDA_CHART_DATASETS_SQL = _eda_sql()
