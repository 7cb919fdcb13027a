"""Batch jobs: reruns replace their outputs, exports read back equal, the dashboard nests every part."""

import json
import os
import tempfile

import pytest

from rupeelens.plans import jobs
from rupeelens.sources.warehouse import matching_paths


def test_bi_export_overview_counts_written_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="bi-")
    overview = {r.table_name: r.row_count for r in jobs.bi_export(spark, small_dir, root).collect()}
    assert set(overview) == {"dim_customers", "dim_products", "dim_date", "dim_channel", "fact_sales"}
    assert overview["dim_channel"] == 4


def test_bi_export_stores_the_numbered_lines_only_once(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="bi-"), "out")
    jobs.bi_export(spark, small_dir, root)
    assert sorted(os.listdir(f"{root}/_stage")) == ["dim_customers", "dim_products"]


def test_full_refresh_resumes_only_the_stopped_run(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="refresh-")
    ran = []
    table = spark.range(3)

    def step(name):
        def run(spark, source_dir, path, as_of):
            ran.append(name)
            if stops_in == name:
                raise RuntimeError("stopped for the test")
            return table
        return run

    for name in jobs.STEPS:
        monkeypatch.setattr(jobs, name, step(name))
    for stops_in in (None, *jobs.STEPS):
        ran.clear()
        if stops_in is None:
            jobs.full_refresh(spark, small_dir, root)
            assert ran == list(jobs.STEPS)
            continue
        with pytest.raises(RuntimeError):
            jobs.full_refresh(spark, small_dir, root)
        at, stops_in = jobs.STEPS.index(stops_in), None
        ran.clear()
        status = [r.status for r in jobs.full_refresh(spark, small_dir, root, resume=True).collect()]
        assert ran == list(jobs.STEPS[at:])
        assert status == ["skipped"] * at + ["done"] * (len(jobs.STEPS) - at)
    ran.clear()
    jobs.full_refresh(spark, small_dir, root, resume=True)
    assert ran == list(jobs.STEPS)  # nothing was stopped: a new run


def test_full_refresh_builds_the_star_once(spark, small_dir):
    """The later steps read what the ETL loaded, and write the same as on their own."""
    refreshed, alone = (tempfile.mkdtemp(prefix="refresh-") for _ in range(2))
    jobs.full_refresh(spark, small_dir, refreshed)
    assert not matching_paths(spark, f"{refreshed}/*/_stage")
    jobs.dashboard_payload(spark, small_dir, alone)
    documents = [spark.read.text(f"{root}/dashboard_data").first()[0] for root in (f"{refreshed}/dashboard_payload", alone)]
    assert documents[0] == documents[1]


def test_fact_query_and_etl_share_one_layout(spark, small_dir):
    from rupeelens import queries as q
    from rupeelens.plans.star import Star
    from rupeelens.sources.fact import read_fact

    root = tempfile.mkdtemp(prefix="layout-")
    jobs.warehouse_etl(spark, small_dir, root)
    before = q.slice_sales(spark, None, star=Star.from_warehouse(spark, root)).count()
    old = spark.conf.get("spark.rupeelens.warehouse")
    spark.conf.set("spark.rupeelens.warehouse", root)
    try:
        q.fact_sales(spark, small_dir)
    finally:
        spark.conf.set("spark.rupeelens.warehouse", old)
    assert before == q.slice_sales(spark, None, star=Star.from_warehouse(spark, root)).count() > 0
    flat = tempfile.mkdtemp(prefix="flat-")
    spark.read.parquet(f"{root}/fact_sales").drop("order_month").write.parquet(f"{flat}/fact_sales")
    with pytest.raises(ValueError, match="order_month"):
        read_fact(spark, flat)


def test_stored_fact_is_partitioned_by_month_and_slices_prune(spark, small_dir):
    from datetime import date

    from rupeelens.operators.slicing import slice_sales

    root = tempfile.mkdtemp(prefix="etl-month-")
    jobs.warehouse_etl(spark, small_dir, root)
    months = [d for d in os.listdir(os.path.join(root, "fact_sales")) if d.startswith("order_month=")]
    assert len(months) > 12
    stored = spark.read.parquet(os.path.join(root, "fact_sales"))
    sliced = slice_sales(stored, date_from=date(2024, 1, 1), date_to=date(2024, 3, 31))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert "order_month" not in sliced.columns
    assert sliced.count() == stored.where("order_date between '2024-01-01' and '2024-03-31'").count()


def test_reports_on_loaded_warehouse_equal_reports_from_raw(spark, small_dir):
    from rupeelens import queries as q
    from rupeelens.plans.star import Star

    root = tempfile.mkdtemp(prefix="etl-star-")
    jobs.warehouse_etl(spark, small_dir, root)
    stored = Star.from_warehouse(spark, root)
    for fn in (q.monthly_trend, q.kpis_by_channel, q.rfm_quantile, q.sales_enriched, q.quarterly_aov, q.slice_sales):
        got = sorted(tuple(r) for r in fn(spark, None, star=stored).collect())
        want = sorted(tuple(r) for r in fn(spark, small_dir).collect())
        assert got == want, fn.__name__
