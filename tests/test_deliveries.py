"""Deliveries merged into the stored fact: corrections, late lines, stops part-way and repeated loads."""

import tempfile
from datetime import date

import pytest

from rupeelens.plans.incremental import load_delivery, stored_lines
from rupeelens.schemas import FACT_LINE_COLUMNS, FACT_LINES, ORDER_ITEMS_RAW, ORDERS_RAW, PRODUCTS_RAW
from rupeelens.sources.versions import MonthTables
from rupeelens.streaming import orders as order_stream


def order(n: int, day: str, status: str = "Delivered") -> tuple:
    return (f"O{n}", "C1", day, "website", "UPI", status, None)


def item(n: int, order_id: int, quantity: int = 1) -> tuple:
    return (f"I{n}", f"O{order_id}", "P1", quantity, None, None)


@pytest.fixture
def load(spark):
    products = spark.createDataFrame([("P1", "Mixer", "Kitchen", None, None, None, None, "2024-01-01")], PRODUCTS_RAW)
    root = tempfile.mkdtemp(prefix="deliveries-")

    def run(orders: list[tuple], items: list[tuple]) -> dict:
        tables = spark.createDataFrame(orders, ORDERS_RAW), spark.createDataFrame(items, ORDER_ITEMS_RAW)
        return found(load_delivery(spark, root, *tables, products))

    def found(fact) -> dict:
        rows = fact.collect()
        assert len(rows) == len({r.order_item_id for r in rows})
        return {r.order_item_id: (r.order_id, r.order_date, r.order_status, r.quantity) for r in rows}

    run.root, run.stored = root, lambda: found(stored_lines(spark, root))
    return run


def test_corrections_late_lines_and_moved_orders(load, spark):
    # Made-up deliveries. O3 has no line yet, and I9's order is still unknown.
    first = load([order(1, "2026-01-05"), order(2, "2026-02-05"), order(3, "2026-03-05")], [item(1, 1), item(2, 2), item(3, 2), item(9, 9)])
    assert set(first) == {"I1", "I2", "I3"}
    untouched = MonthTables(spark, load.root).paths["fact", "2026-01"]
    # O2 was returned and belongs to April, I3 held two pieces, O3 gets its line, and O9 arrives.
    second = [order(2, "2026-04-01", "Returned"), order(9, "2026-04-02")], [item(3, 2, 2), item(4, 3)]
    expected = {
        "I1": ("O1", date(2026, 1, 5), "Delivered", 1),
        "I2": ("O2", date(2026, 4, 1), "Returned", 1),
        "I3": ("O2", date(2026, 4, 1), "Returned", 2),
        "I4": ("O3", date(2026, 3, 5), "Delivered", 1),
        "I9": ("O9", date(2026, 4, 2), "Delivered", 1),
    }
    assert load(*second) == expected
    paths = MonthTables(spark, load.root).paths
    assert paths["fact", "2026-01"] == untouched and ("fact", "2026-02") not in paths
    assert load(*second) == expected


def test_a_load_that_stops_changes_nothing_until_repeated(load, monkeypatch):
    first = load([order(1, "2026-01-05")], [item(1, 1)])
    second = [order(1, "2026-01-05", "Returned")], [item(2, 1)]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(MonthTables, "commit", stop)
        with pytest.raises(InterruptedError):
            load(*second)
    assert load.stored() == first
    returned = ("O1", date(2026, 1, 5), "Returned", 1)
    assert load(*second) == load.stored() == {"I1": returned, "I2": returned}


def test_the_order_stream_leaves_the_schema_of_the_fact_alone():
    assert order_stream.FACT_LINES is FACT_LINES
    assert [field.name for field in FACT_LINES.fields] == FACT_LINE_COLUMNS


def test_corrected_orders_are_looked_for_in_their_own_months(load, monkeypatch):
    # Made-up orders of three months, of which one is corrected.
    load([order(n, f"2026-0{n}-05") for n in (1, 2, 3)], [item(n, n) for n in (1, 2, 3)])
    asked, read = [], MonthTables.read

    def reading(tables, name, schema, months=None):
        asked.append((name, months))
        return read(tables, name, schema, months)

    monkeypatch.setattr(MonthTables, "read", reading)
    assert load([order(2, "2026-02-05", "Returned")], [])["I2"] == ("O2", date(2026, 2, 5), "Returned", 1)
    assert ("fact", {"2026-02"}) in asked
