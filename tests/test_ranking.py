"""Exact global ranking and the score formulas, against Spark's window functions and pandas."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rupeelens.operators.cleaning import least_rows
from rupeelens.operators.ranking import global_rank, ntile_from_position, quantile_bucket


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 1003, 1425])
def test_rank_matches_row_number_with_heavy_ties(spark, n):
    df = spark.range(n).select(
        (F.col("id") % 3).alias("metric"),
        F.format_string("c%06d", (F.col("id") * 7919) % 1000003).alias("key"),
    )
    order = [F.col("metric").desc(), F.col("key")]
    ranked = global_rank(df, order, total="n")
    reference = df.withColumn("expected", F.row_number().over(Window.orderBy(*order)))
    joined = ranked.join(reference, ["metric", "key"])
    assert joined.count() == n
    assert joined.where((F.col("position") != F.col("expected")) | (F.col("n") != n)).count() == 0


def test_rank_does_not_depend_on_input_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 17).alias("m"), F.col("id").cast("string").alias("k"))
    a = {(r.k, r.position) for r in global_rank(df.repartition(3), ["m", "k"]).collect()}
    b = {(r.k, r.position) for r in global_rank(df.repartition(11, "m"), ["m", "k"], num_partitions=5).collect()}
    assert a == b


@pytest.mark.parametrize("n", list(range(1, 23)) + [101, 1003])
def test_ntile_formula_matches_spark_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = df.select(
        ntile_from_position(F.col("r"), F.lit(n)).alias("mine"),
        F.ntile(4).over(Window.orderBy("r")).alias("spark"),
    )
    assert got.where(F.col("mine") != F.col("spark")).count() == 0


@pytest.mark.parametrize("n", list(range(2, 40)) + [699])
def test_quantile_bucket_matches_pandas_qcut_of_ranks(spark, n):
    expected = list(pd.qcut(pd.Series(range(1, n + 1)), 4, labels=[1, 2, 3, 4]).astype(int))
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = [r.b for r in df.select(quantile_bucket(F.col("r"), F.lit(n)).alias("b")).orderBy("r").collect()]
    assert got == expected


def test_quantile_bucket_of_single_row(spark):
    assert spark.range(1).select(quantile_bucket(F.lit(1), F.lit(1)).alias("b")).first().b == 1


def test_repeated_and_unwanted_rows_are_dropped_before_numbering(spark):
    # Made-up rows: every name comes three times; of each the least value stays, and odd ones are dropped.
    df = spark.range(600).selectExpr("lpad(id % 200, 3, '0') AS name", "id AS value")
    ranked = global_rank(df, ["name"], num_partitions=7, within=lambda rows: least_rows(rows, ["name"], ["value"]).where("value % 2 = 0"))
    assert sorted((r["position"], r["name"], r["value"]) for r in ranked.collect()) == [
        (i + 1, f"{2 * i:03d}", 2 * i) for i in range(100)
    ]
