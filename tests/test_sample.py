"""The stratified RFM sample: exact per-segment counts, unchanged rows, a draw fixed by data and seed."""

from pyspark.sql import functions as F

from rupeelens import queries as q
from rupeelens.operators.rfm import rfm_stratified_sample


def test_sample_takes_min_of_segment_size_and_k(spark, small_dir):
    scored = q.rfm_quantile(spark, small_dir)
    sizes = {r.rfm_segment: r["count"] for r in scored.groupBy("rfm_segment").count().collect()}
    sample = rfm_stratified_sample(scored, k=40, seed=42)
    got = {r.rfm_segment: r["count"] for r in sample.groupBy("rfm_segment").count().collect()}
    assert got == {seg: min(n, 40) for seg, n in sizes.items()}
    assert sample.select("customer_id").distinct().count() == sample.count()
    cols = ["customer_id", "recency_days", "frequency", "monetary", "rfm_segment"]
    assert sample.exceptAll(scored.select(*cols)).count() == 0


def test_draw_depends_on_seed_not_partitioning(spark, small_dir):
    scored = q.rfm_quantile(spark, small_dir).cache()
    a = {r.customer_id for r in rfm_stratified_sample(scored.repartition(3), k=5, seed=7).collect()}
    b = {r.customer_id for r in rfm_stratified_sample(scored.repartition(11, F.col("monetary")), k=5, seed=7).collect()}
    c = {r.customer_id for r in rfm_stratified_sample(scored, k=5, seed=8).collect()}
    assert a == b
    assert a != c
    scored.unpersist()
