"""The star schema of one data set, built lazily from the raw exports.

``Star`` holds the raw tables and hands out the cleaned tables as lazy
DataFrames. Nothing is computed until an output is written or collected;
each report composes the pieces it needs into one plan for Catalyst.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.config import AS_OF, CHANNELS, DELIVERED
from rupeelens.operators import model
from rupeelens.schemas import FACT_COLUMNS, FACT_LINE_COLUMNS, FACT_LINES, STAR_SCHEMAS
from rupeelens.sources.fact import read_fact
from rupeelens.sources.raw import RawTables, load_raw_tables
from rupeelens.sources.warehouse import read_table, write_table


class Star:
    """Lazy star schema over raw tables ``raw`` at the as-of date ``as_of``."""

    def __init__(self, spark: SparkSession, raw: RawTables | None, as_of: date = AS_OF, channels=CHANNELS):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self.channels = tuple(channels)

    @classmethod
    def from_path(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Star":
        return cls(spark, load_raw_tables(spark, source_dir), **kwargs)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, root: str, **kwargs) -> "Star":
        """The star as loaded by the ETL job under ``root``; reports read the stored tables.

        The stored fact is partitioned by order month, so date filters skip
        whole months. Raw-table operators (quality counters, orphans) need
        :meth:`from_path` instead.
        """
        star = cls(spark, None, **kwargs)
        fact = read_fact(spark, root)
        star.__dict__["fact_sales"] = fact.select(*FACT_COLUMNS)
        star.__dict__["sliceable_fact"] = fact
        star.__dict__["lines"] = fact.select(*FACT_LINE_COLUMNS)
        for name in ("dim_customers", "dim_products", "dim_date", "dim_channel"):
            star.__dict__[name] = read_table(spark, name, root, STAR_SCHEMAS[name])
        return star

    @cached_property
    def dim_customers(self) -> DataFrame:
        return model.dim_customers(self.raw.customers, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return model.dim_products(self.raw.products)

    @cached_property
    def lines(self) -> DataFrame:
        """Fact lines without fact_id: what every report aggregates."""
        return model.fact_lines(self.raw.items, self.raw.orders, self.raw.products)

    @cached_property
    def delivered(self) -> DataFrame:
        return model.delivered(self.lines, DELIVERED)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """Fact lines with the gapless fact_id (runs a checkpointed global rank)."""
        if "lines" in self.__dict__:  # staged, or already planned for a report
            return model.add_fact_id(self.lines)
        return model.fact_sales(self.raw.items, self.raw.orders, self.raw.products)

    @cached_property
    def sliceable_fact(self) -> DataFrame:
        """The fact for report filters; from the warehouse it keeps its ``order_month`` partition column."""
        return self.fact_sales

    @cached_property
    def sliceable_lines(self) -> DataFrame:
        """Fact lines for report filters, with ``order_month`` where they are stored by month."""
        stored = self.__dict__.get("sliceable_fact")
        return self.lines if stored is None else stored.drop("fact_id")

    def register_views(self) -> None:
        """Name the five star tables in the session's catalog, so that SQL statements can use them."""
        for name in STAR_SCHEMAS:
            getattr(self, name).createOrReplaceTempView(name)

    @cached_property
    def dim_date(self) -> DataFrame:
        """The calendar; where the numbered fact is already stored, its dates are read from there."""
        return model.dim_date(self.__dict__.get("fact_sales", self.lines))

    @cached_property
    def dim_channel(self) -> DataFrame:
        return model.dim_channel(self.spark, self.channels)

    @cached_property
    def enriched(self) -> DataFrame:
        """Dashboard lines: fact lines of known products and customers, all statuses."""
        return model.sales_enriched(self.lines, self.dim_products, self.dim_customers)

    @cached_property
    def enriched_delivered(self) -> DataFrame:
        return model.delivered(self.enriched, DELIVERED)

    def delivered_by(self, *keys: str) -> DataFrame:
        """Delivered quantity, sales and profit of every known customer per ``keys``, with the customer's region.

        Reports that only add these up need no single lines: the lines are
        summed before they are joined with the customers, so only the sums move.
        Once :meth:`with_sums` has stored sums that have all ``keys``, these are
        returned; they add up to the same.
        """
        stored = self.__dict__.get("_sums")
        if stored is not None and set(keys) <= set(stored.columns):
            return stored
        return model.sums_by_customer(self.delivered, self.dim_products, self.dim_customers, keys)

    def with_sums(self, root: str) -> "Star":
        """This star, with its delivered sums per channel, product and region stored under ``root``.

        They have few rows, whatever the number of customers and lines. A job
        with several reports by these columns so deals out the sums of the
        customers once, not once per report.
        """
        keys = ["channel", "product_id", "region"]
        sums = self.delivered_by("channel", "product_id").groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("quantity", "sales_amount", "profit_amount")))
        named = sums.join(self.dim_products.select("product_id", "product_name", "category"), "product_id")
        write_table(named, "_delivered_sums", root)
        self.__dict__["_sums"] = read_table(self.spark, "_delivered_sums", root, named.schema)
        return self

    @cached_property
    def orphan_lines(self) -> DataFrame:
        return model.orphan_lines(self.raw.items, self.raw.orders, self.raw.products)

    def staged(self, root: str, numbered: bool = False) -> "Star":
        """A copy whose fact lines and dimensions are read from tables written under ``root``.

        Jobs that compute many reports stage the expensive parts once: the
        joins and dedups run one time, and every report reads the written
        tables instead of recomputing them (the lineage is cut too). A job that
        needs ``fact_id`` asks for ``numbered`` lines: numbering stores them
        anyway, so all reports read that table and no other copy is written.
        """
        tables = {"dim_customers": self.dim_customers, "dim_products": self.dim_products}
        if not numbered:
            tables["fact_lines"] = self.lines
        for name, df in tables.items():
            write_table(df, name, root)
        staged = Star(self.spark, self.raw, self.as_of, self.channels)
        if numbered:
            staged.__dict__["fact_sales"] = self.fact_sales
            staged.__dict__["lines"] = self.fact_sales.select(*FACT_LINE_COLUMNS)
        else:
            staged.__dict__["lines"] = read_table(self.spark, "fact_lines", root, FACT_LINES)
        staged.__dict__["dim_customers"] = read_table(self.spark, "dim_customers", root, STAR_SCHEMAS["dim_customers"])
        staged.__dict__["dim_products"] = read_table(self.spark, "dim_products", root, STAR_SCHEMAS["dim_products"])
        return staged
