"""A hand-sized shop whose every report was worked out by hand.

The rows are made up for the test. They carry the defects the cleaning must
repair: a duplicated customer row, padded and upper-case names, a blank
email, missing geography, upper- and lower-case channels, a duplicated
order line, a negative quantity, a missing discount and two orphan lines.
"""

from datetime import date
from decimal import Decimal

import pytest

from rupeelens.operators import periods, reports, rfm, sales
from rupeelens.plans.star import Star
from rupeelens.schemas import CUSTOMERS_RAW, ORDER_ITEMS_RAW, ORDERS_RAW, PRODUCTS_RAW
from rupeelens.sources.raw import RawTables

D = Decimal

CUSTOMERS = [
    ("C1", "  asha ", "rao", "a@example.com", "FEMALE", 1990, "Pune", "Maharashtra", "West", "2024-01-01"),
    ("C1", "  asha ", "rao", "a@example.com", "FEMALE", 1990, "Pune", "Maharashtra", "West", "2024-01-01"),
    ("C2", "RAVI", "D'SOUZA", "", "Male", 1985, None, None, None, "2024-06-01"),
    ("C3", "mary-jane", "Khan", "m@example.com", "Female", 2000, "Delhi", "Delhi", "North", "2025-01-01"),
    ("C4", "Imran", "Ali", "i@example.com", "Male", 1995, "Kochi", "Kerala", "South", "2025-02-01"),
]
PRODUCTS = [
    ("P1", " Lamp ", "Home", "Decor", "Acme", D("100.00"), D("60.00"), "2023-01-01"),
    ("P2", "Lamp", "Home", "Decor", "Acme", D("200.00"), D("150.00"), "2023-01-01"),
    ("P3", "Cable", "Tech", "Cables", "Volt", D("50.00"), D("20.00"), "2023-01-01"),
]
ORDERS = [
    ("O1", "C1", "2024-01-31", "WEBSITE", "UPI", "Delivered", D("49")),
    ("O2", "C1", "2024-03-01", "mobile app", "UPI", "Delivered", D("0")),
    ("O3", "C2", "2024-03-15", "Website", "Wallet", "Delivered", D("0")),
    ("O4", "C3", "2026-01-10", "Marketplace", "UPI", "Delivered", D("29")),
    ("O5", "C2", "2026-01-11", "Website", "UPI", "Returned", D("0")),
    ("O6", "C4", "2026-02-01", "Social Commerce", "UPI", "Cancelled", D("0")),
]
ITEMS = [
    ("I1", "O1", "P1", 2, D("10"), D("100.00")),
    ("I1", "O1", "P1", 2, D("10"), D("100.00")),
    ("I2", "O1", "P3", -1, None, D("50.00")),
    ("I3", "O2", "P2", 1, D("25"), D("200.00")),
    ("I4", "O3", "P3", 3, D("0"), D("50.00")),
    ("I5", "O4", "P1", 1, D("0"), D("100.00")),
    ("I6", "O5", "P2", 1, D("0"), D("200.00")),
    ("I7", "O6", "P3", 1, D("0"), D("50.00")),
    ("I8", "O9", "P1", 1, D("0"), D("100.00")),
    ("I9", "O1", "P9", 1, D("0"), D("10.00")),
]
AS_OF = date(2026, 6, 30)


@pytest.fixture(scope="module")
def star(spark):
    raw = RawTables(
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMERS_RAW),
        products=spark.createDataFrame(PRODUCTS, PRODUCTS_RAW),
        orders=spark.createDataFrame(ORDERS, ORDERS_RAW),
        items=spark.createDataFrame(ITEMS, ORDER_ITEMS_RAW),
    )
    return Star(spark, raw, as_of=AS_OF)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_customer_names_and_repairs(star):
    got = {r.customer_id: r for r in star.dim_customers.collect()}
    assert {k: v.full_name for k, v in got.items()} == {
        "C1": "Asha Rao", "C2": "Ravi D'Souza", "C3": "Mary-Jane Khan", "C4": "Imran Ali",
    }
    assert got["C2"].email is None and got["C2"].region == "Unknown" and got["C2"].city == "Unknown"
    assert got["C1"].gender == "Female" and got["C1"].age == 36


def test_fact_amounts_and_calendar(star):
    fact = star.fact_sales.orderBy("fact_id")
    assert rows(fact, "fact_id", "order_item_id", "sales_amount") == [
        (1, "I1", D("180.00")), (2, "I2", D("50.00")), (3, "I3", D("150.00")), (4, "I4", D("150.00")),
        (5, "I5", D("100.00")), (6, "I6", D("200.00")), (7, "I7", D("50.00")),
    ]
    assert star.dim_date.count() == 733
    channels = {r.order_id: r.channel for r in star.lines.select("order_id", "channel").distinct().collect()}
    assert channels["O1"] == "Website" and channels["O2"] == "Mobile App"


def test_orphans(star):
    got = rows(star.orphan_lines.orderBy("order_item_id"), "order_item_id", "reason")
    assert got == [("I8", "unknown_order"), ("I9", "unknown_product")]


def test_kpis(star):
    k = reports.kpi_summary(star.enriched).first()
    assert (k.revenue, k.profit, k.margin_pct, k.orders, k.customers) == (D("630.00"), D("220.00"), 34.92, 4, 3)
    assert (k.aov, k.repeat_rate_pct, k.return_rate_pct) == (157.5, 33.33, 14.29)


def test_kpis_by_channel_recompute_buyers_per_slice(star):
    got = {r.channel: r for r in reports.kpis_by_channel(star.enriched).collect()}
    assert list(got) == ["All", "Website", "Mobile App", "Marketplace", "Social Commerce"]
    social = got["Social Commerce"]
    assert (social.revenue, social.orders, social.customers, social.aov) == (D("0.00"), 0, 0, 0.0)
    assert got["All"].repeat_rate_pct == 33.33
    assert all(got[c].repeat_rate_pct == 0.0 for c in ["Website", "Mobile App", "Marketplace", "Social Commerce"])


def test_monthly_trend_and_filled_months(star):
    assert rows(sales.monthly_trend(star.delivered), "year_month", "orders", "revenue", "profit",
                "profit_margin_pct") == [
        ("2024-01", 1, D("230.00"), D("90.00"), 39.13),
        ("2024-03", 2, D("300.00"), D("90.00"), 30.0),
        ("2026-01", 1, D("100.00"), D("40.00"), 40.0),
    ]
    filled = reports.monthly_revenue_filled(star.delivered).collect()
    assert len(filled) == 25 and sum(1 for r in filled if r.revenue == 0) == 22


def test_yoy_compares_with_previous_row(star):
    assert rows(sales.yoy_growth(star.delivered), "yr", "revenue", "prev_year_revenue", "yoy_growth_pct") == [
        ("2024", D("530.00"), None, None),
        ("2026", D("100.00"), D("530.00"), -81.13),
    ]


def test_top_product_grains(star):
    by_id = rows(sales.top_products(star.delivered, star.dim_products), "product_id", "revenue")
    assert by_id == [("P1", D("280.00")), ("P3", D("200.00")), ("P2", D("150.00"))]
    by_name = rows(reports.top_product_names(star.delivered, star.dim_products), "product_name", "revenue")
    assert by_name == [("Lamp", D("430.00")), ("Cable", D("200.00"))]


def test_return_rate(star):
    got = rows(sales.return_rate_by_category(star.lines, star.dim_products), "category", "total_line_items",
               "returned_items", "return_rate_pct")
    assert got == [("Home", 4, 1, 25.0), ("Tech", 3, 0, 0.0)]


def test_rfm_metrics_and_both_scorings(star):
    metrics = rfm.rfm_metrics(star.delivered, AS_OF)
    assert sorted(rows(metrics, "customer_id", "recency_days", "frequency", "monetary")) == [
        ("C1", 851, 2, D("380.00")), ("C2", 837, 1, D("150.00")), ("C3", 171, 1, D("100.00")),
    ]
    ntile = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_segment) for r in rfm.rfm_ntile(metrics).collect()}
    assert ntile == {
        "C1": (1, 3, 3, "Loyal Customers"),
        "C2": (2, 1, 2, "Needs Attention"),
        "C3": (3, 2, 1, "New / Promising"),
    }
    quant = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_segment)
             for r in rfm.rfm_quantile(metrics).collect()}
    assert quant == {
        "C1": (1, 4, 4, "Loyal Customers"),
        "C2": (3, 1, 2, "New / Promising"),
        "C3": (4, 2, 1, "New / Promising"),
    }
    snapshot = {r.customer_id: r for r in rfm.customer_rfm_snapshot(star.dim_customers, rfm.rfm_quantile(metrics)).collect()}
    c4 = snapshot["C4"]
    assert (c4.recency_days, c4.frequency, c4.monetary, c4.rfm_segment) == (0, 0, D("0.00"), "No Purchases Yet")


def test_period_measures(star):
    ytd = rows(periods.ytd_revenue(star.delivered), "month_start", "ytd_revenue")
    assert ytd == [(date(2024, 1, 1), D("230.00")), (date(2024, 3, 1), D("530.00")), (date(2026, 1, 1), D("100.00"))]
    pop = rows(periods.period_over_period(star.delivered, 2), "month_start", "prior_revenue", "growth_pct")
    assert pop[1] == (date(2024, 3, 1), D("230.00"), 30.43)


def test_rfm_by_period_month_and_year(star):
    by_month = {(r.period_start, r.customer_id): (r.recency_days, r.frequency, r.monetary)
                for r in rfm.rfm_by_period(star.delivered, "month").collect()}
    assert by_month[(date(2024, 1, 1), "C1")] == (0, 1, D("230.00"))
    assert by_month[(date(2024, 3, 1), "C1")] == (30, 1, D("150.00"))
    by_year = {(r.period_start, r.customer_id): (r.recency_days, r.frequency, r.monetary)
               for r in rfm.rfm_by_period(star.delivered, "year").collect()}
    assert by_year == {
        (date(2024, 1, 1), "C1"): (305, 2, D("380.00")),
        (date(2024, 1, 1), "C2"): (291, 1, D("150.00")),
        (date(2026, 1, 1), "C3"): (355, 1, D("100.00")),
    }
