"""RFM analysis: recency, frequency and monetary value per buyer, scores and segments.

Two scorings exist side by side. ``rfm_ntile`` deals each sort into four
equal tiles as SQL ``NTILE(4)`` does; ``rfm_quantile`` cuts each exact rank
into quartiles as the dashboard and BI export do. Both need an exact
position of every buyer in a whole-table order, which ``global_rank``
provides without moving the table into one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.config import AS_OF, NO_PURCHASES
from rupeelens.functions.numeric import money, ratio
from rupeelens.operators.model import STAR_SQL
from rupeelens.operators.ranking import global_rank, ntile_from_position, quantile_bucket
from rupeelens.sqltext import money as _m, ratio as _ratio

# Segment labels, in the order their rules are tried.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
NEW_PROMISING = "New / Promising"
AT_RISK = "At Risk"
NEEDS_ATTENTION = "Needs Attention"

METRICS = ("recency_days", "frequency", "monetary")
METRIC_COLUMNS = ("customer_id", *METRICS)

# Common type of the stacked metric values: holds day counts, order counts and rupee amounts exactly.
_STACK_TYPE = "decimal(22,2)"


def rfm_metrics(delivered: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Per buyer: days from the last order to ``as_of``, distinct orders, total sales.

    The as-of date is not a filter: a later order gives a negative recency.
    """
    agg = delivered.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales_amount").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"),
        money(F.col("monetary")).alias("monetary"),
    )


def segment(r: Column, f: Column, m: Column) -> Column:
    """Segment label from the three scores; the first matching rule wins."""
    return (
        F.when((r >= 3) & (f >= 3) & (m >= 3), F.lit(CHAMPIONS))
        .when((f >= 3) & (m >= 3), F.lit(LOYAL))
        .when((r >= 3) & (f <= 2), F.lit(NEW_PROMISING))
        .when((r <= 2) & (f >= 3), F.lit(AT_RISK))
        .otherwise(F.lit(NEEDS_ATTENTION))
    )


def _positions(metrics: DataFrame, recency_descending: bool) -> DataFrame:
    """Add exact positions ``_pr``, ``_pf``, ``_pm`` and the buyer count ``_n``.

    The three orders are ranked in one pass: every buyer appears once per
    metric in a stacked table keyed (metric, value, customer_id), which is
    ranked globally. Each metric's block holds exactly n rows, so a buyer's
    position within metric k is its stacked position minus k x n. One
    grouping by buyer puts the three positions back on one row.
    """
    recency = -F.col("recency_days") if recency_descending else F.col("recency_days")
    keys = [recency, F.col("frequency"), F.col("monetary")]
    stacked = metrics.select(
        *METRIC_COLUMNS,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_k"), key.cast(_STACK_TYPE).alias("_v")) for k, key in enumerate(keys)])
        ).alias("_s"),
    ).select(*METRIC_COLUMNS, "_s._k", "_s._v")
    ranked = global_rank(stacked, ["_k", "_v", "customer_id"], out="_pos", total="_n3")
    n = (F.col("_n3") / 3).cast("long")
    local = ranked.select(*METRIC_COLUMNS, "_k", (F.col("_pos") - F.col("_k") * n).alias("_r"), n.alias("_n"))
    # The metric columns depend on the buyer only, so grouping by them as well keeps them.
    return local.groupBy(*METRIC_COLUMNS).agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_r"))).alias(name) for k, name in enumerate(("_pr", "_pf", "_pm"))],
        F.max("_n").alias("_n"),
    )


def _scored(ranked: DataFrame, r: Column, f: Column, m: Column) -> DataFrame:
    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
    ).withColumn("rfm_segment", segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_ntile(metrics: DataFrame) -> DataFrame:
    """Scores as ``NTILE(4)`` over recency descending, frequency and monetary ascending.

    Ties go by customer id. The first ``n mod 4`` tiles hold one buyer more.
    Listed by monetary descending.
    """
    ranked = _positions(metrics, recency_descending=True)
    n = F.col("_n")
    out = _scored(
        ranked,
        ntile_from_position(F.col("_pr"), n),
        ntile_from_position(F.col("_pf"), n),
        ntile_from_position(F.col("_pm"), n),
    )
    return out.orderBy(F.desc("monetary"), F.asc("customer_id"))


def rfm_quantile(metrics: DataFrame) -> DataFrame:
    """Scores by cutting each buyer's exact ascending rank into quartiles.

    With position r among n buyers the bucket is
    ``max(1, floor((4(r-1) + n - 2) / (n - 1)))`` (1 when n = 1). Recency
    scores are reversed (``5 - bucket``) so the most recent buyers score 4.
    """
    ranked = _positions(metrics, recency_descending=False)
    n = F.col("_n")
    return _scored(
        ranked,
        (F.lit(5) - quantile_bucket(F.col("_pr"), n)).cast("int"),
        quantile_bucket(F.col("_pf"), n),
        quantile_bucket(F.col("_pm"), n),
    )


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Buyers and mean monetary value per segment (segments without buyers are absent)."""
    agg = scored.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("_total")
    )
    return agg.select(
        "rfm_segment",
        F.col("customers").cast("long"),
        ratio(F.col("_total"), F.col("customers")).alias("avg_monetary"),
    ).orderBy(F.desc("customers"), F.asc("rfm_segment"))


def rfm_stratified_sample(scored: DataFrame, k: int = 40, seed: int = 42) -> DataFrame:
    """Exactly ``min(count, k)`` buyers per segment, drawn without replacement.

    Buyers are ordered by a seeded hash of their id, so the draw depends on
    the data and seed only, never on partitioning. The per-segment cut is a
    ``row_number`` filter, which Spark runs with a partial top-k before the
    shuffle: a segment holding most buyers still ships only ``k`` rows per
    task.
    """
    draw = F.md5(F.concat(F.col("customer_id"), F.lit(f":{seed}")))
    w = Window.partitionBy("rfm_segment").orderBy(draw, F.col("customer_id"))
    picked = scored.withColumn("_draw", F.row_number().over(w)).where(F.col("_draw") <= k)
    return picked.select("customer_id", "recency_days", "frequency", "monetary", "rfm_segment")


def customer_rfm_snapshot(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """Every registered customer with recency, frequency, monetary and segment.

    Customers without a delivered purchase get 0, 0, 0.00 and
    ``No Purchases Yet``; buyers unknown to the customer table do not appear.
    """
    rfm = scored.select("customer_id", "recency_days", "frequency", "monetary", "rfm_segment")
    joined = customers.join(rfm, "customer_id", "left")
    bought = F.col("rfm_segment").isNotNull()
    return joined.select(
        *customers.columns,
        F.when(bought, F.col("recency_days")).otherwise(F.lit(0)).cast("int").alias("recency_days"),
        F.when(bought, F.col("frequency")).otherwise(F.lit(0)).cast("long").alias("frequency"),
        money(F.when(bought, F.col("monetary")).otherwise(F.lit(0))).alias("monetary"),
        F.when(bought, F.col("rfm_segment")).otherwise(F.lit(NO_PURCHASES)).alias("rfm_segment"),
    )


def rfm_by_period(delivered: DataFrame, grain: str = "month") -> DataFrame:
    """Recency, frequency and monetary per buyer within each month (or year).

    Recency counts days from the buyer's last order in the period to the
    period's last day.
    """
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    months = 1 if grain == "month" else 12
    start = F.trunc("order_date", grain)
    agg = delivered.groupBy(start.alias("period_start"), "customer_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales_amount").alias("monetary"),
    )
    period_end = F.date_sub(F.add_months(F.col("period_start"), months), 1)
    return agg.select(
        "period_start",
        "customer_id",
        F.datediff(period_end, F.col("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"),
        money(F.col("monetary")).alias("monetary"),
    )


def rfm_cuts_approx(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile boundaries of recency, frequency and monetary.

    One partial-aggregation pass with mergeable quantile summaries; no global
    sort. The rank error is at most ``n / accuracy``, and with fewer buyers
    than ``accuracy`` the summary is exact and each cut is the value at rank
    ``ceil(q x n / 4)``.
    """
    long = metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                    for name in METRICS
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    cuts = long.groupBy("metric").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("cuts")
    )
    return cuts.select("metric", F.posexplode("cuts").alias("q", "cut_value")).select(
        "metric", (F.col("q") + 1).cast("int").alias("quartile"), F.col("cut_value").cast("double")
    ).orderBy("metric", "quartile")


def segment_migration(delivered: DataFrame, earlier: date, later: date) -> DataFrame:
    """(customer_id, from_segment, to_segment): every buyer's segment at two dates.

    At each date only lines up to it count, and their buyers are scored among
    themselves. Those who had not bought by the earlier date come from
    ``No Purchases Yet``.
    """

    def segments(at: date, name: str) -> DataFrame:
        scored = rfm_quantile(rfm_metrics(delivered.where(F.col("order_date") <= F.lit(at)), at))
        return scored.select("customer_id", F.col("rfm_segment").alias(name))

    moved = segments(later, "to_segment").join(segments(earlier, "from_segment"), "customer_id", "left")
    return moved.select("customer_id", F.coalesce("from_segment", F.lit(NO_PURCHASES)).alias("from_segment"), "to_segment")


# --- reference SQL (DuckDB, over the raw tables) --------------------------

_METRICS_CTE = """,
rfm_metrics AS (
  SELECT customer_id, CAST(date_diff('day', max(order_date), DATE '2026-06-30') AS INTEGER) AS recency_days,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS monetary
  FROM delivered GROUP BY 1)"""

_SEGMENT_SQL = """CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
       WHEN f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
       WHEN r_score >= 3 AND f_score <= 2 THEN 'New / Promising'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
       ELSE 'Needs Attention' END"""


def _bucket_sql(p: str) -> str:
    return f"CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST((4 * ({p} - 1) + n - 2) // (n - 1) AS INTEGER)) END"


_QUANTILE_CTE = _METRICS_CTE + f""",
rfm_positions AS (
  SELECT *, row_number() OVER (ORDER BY recency_days, customer_id) AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) AS pf,
         row_number() OVER (ORDER BY monetary, customer_id) AS pm, count(*) OVER () AS n
  FROM rfm_metrics),
rfm_scores AS (
  SELECT customer_id, recency_days, frequency, monetary, CAST(5 - {_bucket_sql('pr')} AS INTEGER) AS r_score,
         CAST({_bucket_sql('pf')} AS INTEGER) AS f_score, CAST({_bucket_sql('pm')} AS INTEGER) AS m_score
  FROM rfm_positions),
rfm_quantile AS (SELECT *, {_SEGMENT_SQL} AS rfm_segment FROM rfm_scores)"""

RFM_METRICS_SQL = STAR_SQL + _METRICS_CTE + "\nSELECT * FROM rfm_metrics"

GLOBAL_RANK_SQL = STAR_SQL + _METRICS_CTE + """
SELECT customer_id, monetary, CAST(row_number() OVER (ORDER BY monetary, customer_id) AS BIGINT) AS position
FROM rfm_metrics"""

RFM_QUANTILE_SQL = STAR_SQL + _QUANTILE_CTE + "\nSELECT * FROM rfm_quantile"

RFM_NTILE_SQL = STAR_SQL + _METRICS_CTE + f""",
tiles AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
  FROM rfm_metrics)
SELECT *, {_SEGMENT_SQL} AS rfm_segment FROM tiles ORDER BY monetary DESC, customer_id"""

RFM_SEGMENT_SUMMARY_SQL = STAR_SQL + _QUANTILE_CTE + f"""
SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers, {_ratio('sum(monetary)', 'count(*)')} AS avg_monetary
FROM rfm_quantile GROUP BY 1 ORDER BY 2 DESC, 1"""

CUSTOMER_RFM_SNAPSHOT_SQL = STAR_SQL + _QUANTILE_CTE + """
SELECT c.*, CAST(coalesce(q.recency_days, 0) AS INTEGER) AS recency_days,
       CAST(coalesce(q.frequency, 0) AS BIGINT) AS frequency,
       CAST(coalesce(q.monetary, 0) AS DECIMAL(18,2)) AS monetary,
       coalesce(q.rfm_segment, 'No Purchases Yet') AS rfm_segment
FROM dim_customers c LEFT JOIN rfm_quantile q ON c.customer_id = q.customer_id"""

RFM_BY_PERIOD_SQL = STAR_SQL + f""",
per_period AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, customer_id, max(order_date) AS last_order,
         count(DISTINCT order_id) AS frequency, sum(sales_amount) AS monetary
  FROM delivered GROUP BY 1, 2)
SELECT period_start, customer_id, CAST(date_diff('day', last_order, last_day(period_start)) AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, {_m('monetary')} AS monetary
FROM per_period"""


def _segments_sql(at: str) -> str:
    scored = _QUANTILE_CTE.replace("2026-06-30", at)
    return f"""(WITH delivered AS (SELECT * FROM fact_lines WHERE order_status = 'Delivered' AND order_date <= DATE '{at}'){scored}
 SELECT customer_id, rfm_segment FROM rfm_quantile)"""


SEGMENT_MIGRATION_SQL = STAR_SQL + f"""
SELECT l.customer_id, coalesce(e.rfm_segment, 'No Purchases Yet') AS from_segment, l.rfm_segment AS to_segment
FROM {_segments_sql('2026-06-30')} l LEFT JOIN {_segments_sql('2026-03-31')} e ON l.customer_id = e.customer_id"""
