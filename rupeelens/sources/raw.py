"""The four raw exports, read with their fixed schemas.

Raw tables are stored as Parquet datasets named ``<table>.parquet`` under one
folder. Columns are selected and cast to the declared schema, so a file that
carries extra columns or wider types still yields exactly the raw schema, and
Catalyst prunes the scan to the columns a query uses.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns from ``df``, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``customers_raw``, ``products_raw``, ...)."""
    schema = RAW_SCHEMAS[name]
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), schema)


class RawTables(NamedTuple):
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame


def load_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Read all four raw exports under ``source_dir``."""
    return RawTables(
        customers=read_raw_table(spark, source_dir, "customers_raw"),
        products=read_raw_table(spark, source_dir, "products_raw"),
        orders=read_raw_table(spark, source_dir, "orders_raw"),
        items=read_raw_table(spark, source_dir, "order_items_raw"),
    )
