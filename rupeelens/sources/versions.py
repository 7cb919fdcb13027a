"""Month-partitioned tables that switch to a new version in one step.

A load writes only the months that it changes, into a folder of its own. A new
version is a short list that names the folder of every month, old and new; it
takes effect when that list is committed. A load that stops before leaves the
last version in use, and can simply be run again.

Layout under one root: ``data/<load>/<table>/order_month=<yyyy-MM>`` and
``versions/<number>``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rupeelens.sources.warehouse import matching_paths

_MONTH = "order_month"
_LIST = "table_name string, order_month string, path string"


class MonthTables:
    """The tables of one version; ``number`` is 0 before the first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        committed = sorted(matching_paths(spark, f"{self.root}/versions/*/_SUCCESS"))
        self.number = int(committed[-1].split("/")[-2]) if committed else 0
        listed = spark.read.schema(_LIST).parquet(committed[-1].rsplit("/", 1)[0]).collect() if committed else []
        self.paths = {(row["table_name"], row[_MONTH]): row["path"] for row in listed}

    def read(self, name: str, schema: T.StructType, months: Sequence[str] | None = None) -> DataFrame:
        """Table ``name``, or the given months of it; no rows if nothing was stored."""
        paths = [path for (table, month), path in self.paths.items() if table == name and (months is None or month in months)]
        # With the limit Spark knows that there are no rows, and leaves out joins with them.
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema).limit(0)

    def new_load(self) -> str:
        """A folder for the data of one load."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, load: str) -> dict[tuple[str, str], str]:
        """Write the months of ``df``, which has an ``order_month``; return where each one is."""
        # One month may hold most rows: Spark splits its partition where it is large.
        df.hint("rebalance", _MONTH).write.partitionBy(_MONTH).parquet(f"{load}/{name}")
        found = matching_paths(self.spark, f"{load}/{name}/{_MONTH}=*")
        return {(name, path.rsplit("=", 1)[1]): path for path in found}

    def commit(self, changed: dict[tuple[str, str], str], replaced: set[tuple[str, str]]) -> "MonthTables":
        """Make a version of the ``changed`` months and all others that are not ``replaced``."""
        kept = {key: path for key, path in self.paths.items() if key not in replaced}
        rows = [(*key, path) for key, path in (kept | changed).items()]
        started = matching_paths(self.spark, f"{self.root}/versions/*")
        number = 1 + max([int(path.rsplit("/", 1)[1]) for path in started], default=0)
        # Two loads at once would both take this number; the second one fails.
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/versions/{number:08d}")
        return MonthTables(self.spark, self.root)
