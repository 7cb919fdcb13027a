"""All report pages under one set of filters, as the slicers of a BI report set them."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rupeelens.operators import cohort, reports, rfm, sales
from rupeelens.operators.slicing import slice_sales
from rupeelens.plans.star import Star
from rupeelens.schemas import FACT_LINE_COLUMNS, FACT_LINES
from rupeelens.sources.warehouse import read_table, write_table

#: Report -> how to compute it from a star, and the columns that name its rows.
PAGES: dict[str, tuple[Callable[[Star], DataFrame], tuple[str, ...]]] = {
    "kpi_summary": (lambda s: reports.kpi_summary(s.lines, s.dim_customers), ()),
    "monthly_trend": (lambda s: sales.monthly_trend(s.delivered), ("year_month",)),
    "channel_mix": (lambda s: reports.channel_mix(s.delivered_by("channel")), ("channel",)),
    "regional_sales": (lambda s: sales.regional_sales(s.delivered, s.dim_customers), ("region",)),
    "top_product_names": (lambda s: reports.top_product_names(s.delivered, s.dim_products), ("product_name",)),
    "category_profitability": (lambda s: sales.category_profitability(s.delivered, s.dim_products), ("category",)),
    "return_rate_by_category": (lambda s: sales.return_rate_by_category(s.lines, s.dim_products), ("category",)),
    "quarterly_aov": (lambda s: sales.quarterly_aov(s.delivered, s.dim_date), ("year", "quarter")),
    "rfm_segment_summary": (lambda s: rfm.rfm_segment_summary(rfm.rfm_quantile(rfm.rfm_metrics(s.delivered, s.as_of))), ("rfm_segment",)),
    "new_vs_returning": (lambda s: cohort.new_vs_returning(s.delivered), ("year_month",)),
    "demographic_breakdown": (lambda s: cohort.demographic_breakdown(s.delivered, s.dim_customers), ("age_band", "gender")),
    "cohort_activity": (lambda s: cohort.cohort_activity(s.delivered), ("cohort_month", "month_index")),
}


def sliced(star: Star, root: str, **filters) -> Star:
    """A star whose lines are those that pass the filters of ``slice_sales``.

    The kept lines are written once under ``root``; every report reads them from there.
    """
    kept = slice_sales(star.sliceable_lines, star.dim_customers, **filters).select(*FACT_LINE_COLUMNS)
    write_table(kept, "sliced_lines", root)
    out = Star(star.spark, star.raw, star.as_of, star.channels)
    out.__dict__["lines"] = read_table(star.spark, "sliced_lines", root, FACT_LINES)
    out.__dict__["dim_customers"], out.__dict__["dim_products"] = star.dim_customers, star.dim_products
    return out


def long_form(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row per report row and numeric column: report, item, sub_item, measure, value."""
    numeric = [f.name for f in report.schema.fields if f.name not in keys and isinstance(f.dataType, T.NumericType)]
    items = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric])
    rows = report.select(F.lit(name).alias("report"), items[0].alias("item"), items[1].alias("sub_item"), F.explode(values).alias("_v"))
    return rows.select("report", "item", "sub_item", "_v.measure", "_v.value")


def report_pages(
    star: Star,
    root: str,
    date_from: date | None = None,
    date_to: date | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Every report of ``PAGES`` over the lines that pass the filters, in one table.

    First purchases, repeat buyers and scores see the kept lines only. Without
    filters each report equals its own query. Reports are at most a few thousand
    rows, whatever the number of lines.
    """
    kept = sliced(star, root, date_from=date_from, date_to=date_to, regions=regions, channels=channels)
    pages = [long_form(report(kept), name, keys) for name, (report, keys) in PAGES.items()]
    out = pages[0]
    for page in pages[1:]:
        out = out.unionByName(page)
    return out
