"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(col: Column) -> Column:
    """Parse ISO ``yyyy-MM-dd`` text; malformed text raises under ANSI mode."""
    return F.to_date(col, "yyyy-MM-dd")


def year_month(col: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(col, "yyyy-MM")


def month_start(col: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col, "month")


def month_number(col: Column) -> Column:
    """``year x 12 + month``: month differences count calendar months."""
    return F.year(col) * 12 + F.month(col)
