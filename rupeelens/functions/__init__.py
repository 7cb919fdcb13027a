"""Column expressions shared by the operators (all built-in, JVM-side)."""

from rupeelens.functions.numeric import money, ratio, ratio_pct, round_money
from rupeelens.functions.text import strip_space, title_case
from rupeelens.functions.dates import month_number, month_start, parse_iso_date, year_month

__all__ = [
    "money",
    "ratio",
    "ratio_pct",
    "round_money",
    "strip_space",
    "title_case",
    "month_number",
    "month_start",
    "parse_iso_date",
    "year_month",
]
