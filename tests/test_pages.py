"""Report pages under shared filters, and SQL statements over the star's tables."""

import tempfile

import pytest

from rupeelens import queries
from rupeelens.plans.pages import  report_pages
from rupeelens.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return Star.from_path(spark, small_dir).staged(tempfile.mkdtemp(prefix="stage-"))


def by_report(rows) -> dict:
    found = {}
    for report, *row in rows.collect():
        found.setdefault(report, set()).add(tuple(row))
    return found


def test_any_statement_over_the_star(spark, star):
    statement = "SELECT channel_name, count(fact_id) AS n FROM dim_channel LEFT JOIN fact_sales ON channel = channel_name GROUP BY 1"
    found = dict(map(tuple, queries.star_sql(spark, None, statement, star=star).collect()))
    counts = dict(map(tuple, star.lines.groupBy("channel").count().collect()))
    assert len(found) == 4 and found == {name: counts.get(name, 0) for name in found}
