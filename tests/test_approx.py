"""Approximate quartile cuts and distinct-count sketches against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rupeelens.operators.approx import approx_monthly_buyers
from rupeelens.operators.rfm import rfm_cuts_approx


def _metrics(spark, n, seed):
    rnd = random.Random(seed)
    rows = [(f"C{i:05d}", rnd.randint(-5, 40), rnd.choice([1, 1, 1, 2, 3, 7]), rnd.randint(0, 10_000) / 4)
            for i in range(n)]
    return spark.createDataFrame(rows, "customer_id string, recency_days int, frequency long, monetary double"), rows


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 64, 99])
def test_small_inputs_cut_exactly_at_rank(spark, n):
    df, rows = _metrics(spark, n, n)
    got = {(r.metric, r.quartile): r.cut_value for r in rfm_cuts_approx(df).collect()}
    for col, metric in enumerate(("recency_days", "frequency", "monetary"), start=1):
        values = sorted(float(r[col]) for r in rows)
        for q in (1, 2, 3):
            assert got[(metric, q)] == values[math.ceil(q * n / 4) - 1]


def test_large_input_cut_within_one_percent_of_rank(spark):
    n = 20_000
    df, rows = _metrics(spark, n, 7)
    got = {(r.metric, r.quartile): r.cut_value for r in rfm_cuts_approx(df).collect()}
    for col, metric in enumerate(("recency_days", "frequency", "monetary"), start=1):
        values = sorted(float(r[col]) for r in rows)
        for q in (1, 2, 3):
            target = q * n / 4
            window = values[max(0, int(target - 0.01 * n) - 1): int(target + 0.01 * n) + 1]
            assert got[(metric, q)] in window


def test_buyer_estimates_exact_when_small_and_close_when_large(spark):
    # Made-up delivered lines: month 2024-01 has 60 buyers, 2024-02 has 30,000.
    small = spark.range(60).select(F.format_string("C%d", "id").alias("customer_id"),
                                   F.lit("2024-01-15").cast("date").alias("order_date"),
                                   F.format_string("O%d", "id").alias("order_id"))
    large = spark.range(60_000).select(F.format_string("C%d", F.col("id") % 30_000).alias("customer_id"),
                                       F.lit("2024-02-15").cast("date").alias("order_date"),
                                       F.format_string("P%d", "id").alias("order_id"))
    got = {r.year_month: r for r in approx_monthly_buyers(small.unionByName(large)).collect()}
    assert got["2024-01"].buyers_estimate == 60 and got["2024-01"].orders == 60
    assert abs(got["2024-02"].buyers_estimate - 30_000) <= 0.05 * 30_000
