"""Name and channel normalisation."""

import pytest
from pyspark.sql import functions as F

from rupeelens.functions.text import strip_space, title_case


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("O'NEIL", "O'Neil"),
        ("mary-jane", "Mary-Jane"),
        ("d'costa", "D'Costa"),
        ("MARY-ANN", "Mary-Ann"),
        ("zoë", "Zoë"),
        ("ŁUCJA gómez", "Łucja Gómez"),
        ("mobile app", "Mobile App"),
        ("SOCIAL COMMERCE", "Social Commerce"),
        ("3rd-party", "3Rd-Party"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(title_case(F.col("s")).alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  Lamp ", "Lamp"),
        ("Lamp\t", "Lamp"),
        (" Lamp ", "Lamp"),
        ("Lamp  Shade", "Lamp  Shade"),
        ("   ", ""),
    ],
)
def test_strip_space(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(strip_space(F.col("s")).alias("t")).first().t
    assert got == expected
