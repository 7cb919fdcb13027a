"""The stored sales fact: one layout for every writer and reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.functions.dates import year_month
from rupeelens.schemas import FACT_SALES_STORED
from rupeelens.sources.warehouse import matching_files, read_table, table_path, write_table


def write_fact(fact: DataFrame, root: str) -> str:
    """Write the fact partitioned by ``order_month`` (``yyyy-MM``), replacing earlier contents.

    Month folders let date-sliced reads skip whole months. The rows arrive
    range-partitioned by order_item_id, which rises with the order date, so
    each task writes into few month folders.
    """
    return write_table(fact.withColumn("order_month", year_month(F.col("order_date"))), "fact_sales", root,
                       partition_by=["order_month"])


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with its ``order_month``; a fact without month folders is refused.

    Its months would read as null, and every date filter would drop all rows.
    """
    path = table_path(spark, "fact_sales", root)
    if matching_files(spark, f"{path}/part-*"):
        raise ValueError(f"the fact at {path} is not partitioned by order_month; write it with write_fact")
    return read_table(spark, "fact_sales", root, FACT_SALES_STORED)
