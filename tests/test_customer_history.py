"""The history of customers' places over several exports (all rows are made up for the test)."""

from datetime import date

import pytest

from rupeelens.plans import customer_history as history
from rupeelens.sources.raw import load_raw_tables
from rupeelens.sources.versions import MonthTables

FIRST, SECOND, THIRD = date(2026, 3, 31), date(2026, 6, 30), date(2026, 9, 30)


def _export(spark, small_dir, places):
    schema = load_raw_tables(spark, small_dir).customers.schema
    rows = [{"customer_id": c, "city": p, "state": "S", "region": "North", "signup_date": None} for c, p in places.items()]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def _rows(table):
    return sorted(((r.customer_id, r.city, r.valid_from, r.valid_to) for r in table.collect()), key=str)


def test_places_over_three_exports(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "history")
    history.load_customer_export(spark, root, _export(spark, small_dir, {"A": "Pune", "B": "Delhi", "C": None}), FIRST)
    second = _export(spark, small_dir, {"A": "Mumbai", "B": "Delhi", "C": "Agra", "D": "Surat"})
    before = _rows(history.customer_history(spark, root))
    assert before == [("A", "Pune", FIRST, None), ("B", "Delhi", FIRST, None), ("C", "Unknown", FIRST, None)]

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(MonthTables, "commit", stopped)
        with pytest.raises(RuntimeError):
            history.load_customer_export(spark, root, second, SECOND)
    assert _rows(history.customer_history(spark, root)) == before

    after = [
        ("A", "Mumbai", SECOND, None), ("A", "Pune", FIRST, SECOND), ("B", "Delhi", FIRST, None),
        ("C", "Agra", SECOND, None), ("C", "Unknown", FIRST, SECOND), ("D", "Surat", SECOND, None),
    ]
    for _ in range(2):
        loaded = history.load_customer_export(spark, root, second, SECOND)
        assert sorted(_rows(loaded), key=str) == sorted(after, key=str)

    # A moves back, B is missing from the export.
    third = history.load_customer_export(spark, root, _export(spark, small_dir, {"A": "Pune", "C": "Agra", "D": "Surat"}), THIRD)
    moved = [row for row in after if row != ("A", "Mumbai", SECOND, None)] + [("A", "Mumbai", SECOND, THIRD), ("A", "Pune", THIRD, None)]
    assert sorted(_rows(third), key=str) == sorted(moved, key=str)
    with pytest.raises(ValueError):
        history.load_customer_export(spark, root, second, SECOND)
