"""Plan properties: no Python evaluation in any report, filters and pruning reach the scan."""

import pytest

from rupeelens import queries as q
from rupeelens.operators.cleaning import dedup_by_key
from rupeelens.plans.star import Star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(q.date_coverage(spark, small_dir))
    assert "unit_price_at_sale" in plan
    assert "signup_date" not in plan


def test_rows_are_dealt_out_by_key_before_they_are_sorted(spark):
    rows = spark.createDataFrame([("a", "2"), ("a", "1"), ("b", None), (None, "1"), (None, "0")], "id string, x string")
    one = dedup_by_key(rows, ["id"])
    assert {tuple(r) for r in one.collect()} == {("a", "1"), ("b", None), (None, "0")}
    plan = _plan(dedup_by_key(rows, ["id"]))
    assert plan.count("Sort [") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Sort [") < plan.index("Exchange hashpartitioning")


def test_the_levels_of_the_cube_multiply_sums_not_customers(spark, small_dir, monkeypatch):
    monkeypatch.setattr(q, "_written", lambda df, name: df)
    plan = q.sales_cube(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    levels = [node for node in _nodes(plan) if node.nodeName() == "Expand"]
    assert levels and not any("customer_id" in node.output().toString() for node in levels)


def test_the_calendar_reads_the_numbered_fact_once_it_is_stored(spark, small_dir):
    star = Star.from_path(spark, small_dir)
    expected = star.dim_date.collect()
    star = Star.from_path(spark, small_dir)
    assert star.fact_sales.columns[0] == "fact_id"
    assert not any("order_items_raw" in path for path in star.dim_date.inputFiles())
    assert sorted(star.dim_date.collect()) == sorted(expected)


@pytest.mark.parametrize("fn", [q.monthly_trend_by_channel, q.category_by_channel, q.top_products_by_channel, q.region_by_channel], ids=lambda f: f.__name__)
def test_channels_and_their_total_come_from_one_pass_over_the_lines(spark, small_dir, fn):
    plan = fn(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    leaves = [node.output().toString() for node in _nodes(plan) if not node.children().size()]
    assert sum("order_item_id#" in columns for columns in leaves) == 1


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
