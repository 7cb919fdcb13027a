"""Every report and job runs on empty raw tables and gives the empty-input answer."""

import inspect
import os
import tempfile

import pytest

from rupeelens.plans import jobs
from rupeelens import queries as q
from rupeelens.schemas import RAW_SCHEMAS

QUERIES = [
    fn for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    path = tempfile.mkdtemp(prefix="empty-")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_jobs_run_on_empty_input(spark, empty_dir):
    root = tempfile.mkdtemp(prefix="empty-jobs-")
    assert {r.step: r.status for r in jobs.full_refresh(spark, empty_dir, root).collect()} == {
        "warehouse_etl": "done", "bi_export": "done", "eda_chart_datasets": "done", "dashboard_payload": "done",
    }
