"""The demand forecast against months that it has not seen."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from rupeelens.functions.dates import month_start
from rupeelens.operators.forecast import demand_forecast
from rupeelens.plans.star import Star


def test_forecast_beats_the_same_month_last_year(spark, data_root):
    star = Star.from_path(spark, os.path.join(data_root, "sf0.01"))
    sold = star.delivered.groupBy("product_id", month_start(F.col("order_date")).alias("month_start")).agg(F.sum("quantity").alias("sold")).cache()
    forecast = demand_forecast(star.delivered, star.dim_products, date(2026, 3, 1))
    last_year = sold.select("product_id", F.add_months("month_start", 12).alias("month_start"), F.col("sold").alias("before"))
    compared = forecast.join(sold, ["product_id", "month_start"], "left").join(last_year, ["product_id", "month_start"], "left").na.fill(0)
    error = compared.agg(F.sum(F.abs(F.col("units") - F.col("sold"))).alias("ours"), F.sum(F.abs(F.col("before") - F.col("sold"))).alias("plain")).first()
    assert error.ours < 0.9 * error.plain


def test_forecast_by_hand(spark):
    lines = [("A", date(2025, m, 5), 2) for m in range(1, 13)] + [("B", date(2025, 12, 9), 12), ("A", date(2026, 1, 3), 500), ("A", date(2024, 12, 3), 500)]
    delivered = spark.createDataFrame(lines, "product_id string, order_date date, quantity int")
    products = spark.createDataFrame([("A", date(2020, 1, 1)), ("B", date(2025, 11, 20)), ("C", None)], "product_id string, launch_date date")
    found = {(r.product_id, r.month_start): r.units for r in demand_forecast(delivered, products, date(2025, 12, 1), 12).collect()}
    assert len(found) == 36
    # 36 units in the year: 3 a month on average, 2 in January and 14 in December.
    assert found["A", date(2026, 1, 1)] == pytest.approx(2 * 2 / 3, abs=0.01)
    assert found["A", date(2026, 12, 1)] == pytest.approx(2 * 14 / 3, abs=0.01)
    assert found["B", date(2026, 1, 1)] == pytest.approx(6 * 2 / 3, abs=0.01)
    assert found["C", date(2026, 1, 1)] == 0
    assert {r.units for r in demand_forecast(delivered.limit(0), products, date(2025, 12, 1)).collect()} == {0.0}
