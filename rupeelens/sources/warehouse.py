"""Warehouse tables: Parquet folders under one root, replaced as a whole.

The root comes from the session: ``spark.rupeelens.warehouse`` when set,
otherwise Spark's own ``spark.sql.warehouse.dir``. A table is written with
overwrite semantics and committed with a ``_SUCCESS`` marker; reading a
table without its marker fails, so a job stopped part-way never serves
partial rows and simply rewrites the table when run again.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.rupeelens.warehouse"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, in any file system that Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def matching_files(spark: SparkSession, pattern: str) -> int:
    """How many paths match ``pattern``."""
    return len(matching_paths(spark, pattern))


def is_committed(spark: SparkSession, name: str, root: str | None = None) -> bool:
    """Whether table ``name`` exists and its write finished."""
    return matching_files(spark, f"{table_path(spark, name, root)}/_SUCCESS") > 0


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the warehouse tables of this session."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and must be set. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before ranking"
            )
        configured = tempfile.mkdtemp(prefix="rupeelens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"


def write_table(df: DataFrame, name: str, root: str | None = None, partition_by=None) -> str:
    """Write ``df`` as table ``name``, replacing earlier contents; return its path."""
    path = table_path(df.sparkSession, name, root)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, name: str, root: str | None = None, schema=None) -> DataFrame:
    """Read a committed warehouse table; refuse one whose write did not finish.

    With ``schema`` (partition columns included) nothing is inferred, and an
    empty partitioned table reads as empty.
    """
    path = table_path(spark, name, root)
    if not is_committed(spark, name, root):
        raise FileNotFoundError(f"table {name} at {path} is missing or was not committed")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
