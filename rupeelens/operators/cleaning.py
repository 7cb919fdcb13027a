"""Row-level cleaning of the raw exports.

Dedup keeps one whole row per key. Row order does not exist in Spark, so the
kept row is chosen by value: the least row in the order of the other columns.
That makes every rebuild of the star give the same rows, whatever the file
split or the executor that ran a task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.config import CHANNELS
from rupeelens.functions.text import strip_space, title_case

_PICK = "_dedup_pick"


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the least row by ``order_cols`` (default: all other columns).

    Planned as a ``min`` over a struct of the other columns. Struct order is
    field by field with nulls first, so the kept row depends on the values
    only. Such a ``min`` needs sorted rows. They are dealt out by key first and
    then sorted, since few keys repeat and sorting whole input files before the
    shuffle as well would hardly save any rows.
    """
    keys = list(keys)
    others = list(order_cols) if order_cols is not None else [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    return least_rows(df.repartition(*keys), keys, others)


def least_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """:func:`dedup_by_key` for rows that are already dealt out by ``keys``, by hash or by range: they stay in place."""
    others = list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in others]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*others, *rest)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in others + rest]).select(*df.columns)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (one hash aggregation, combined map-side)."""
    return df.dropDuplicates()


def normalize_name(col):
    """Strip outer white space and title-case, for person names and gender."""
    return title_case(strip_space(col))


def blank_to_null(col):
    """An empty string becomes null; anything else is kept."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def fill_missing(col, value):
    return F.coalesce(col, F.lit(value))


def standardize_channel(col, channels: Sequence[str] = CHANNELS):
    """Strip and title-case a channel name; unknown names are kept, null stays null.

    Canonical names are already in that form, so the regular expressions run
    only for the few values that need repair.
    """
    return F.when(col.isin(list(channels)), col).otherwise(title_case(strip_space(col)))


def is_canonical_channel(col, channels: Sequence[str] = CHANNELS):
    """True when the raw channel is exactly one of the canonical names (null is not)."""
    return F.coalesce(col.isin(list(channels)), F.lit(False))


def repair_quantity(col):
    """A negative quantity is a keying error, not a refund: take its absolute value."""
    return F.abs(col)


def drop_orphans(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order and product both exist (exact ids; a null id matches nothing).

    Two semi-joins against the distinct ids; ``orphan_lines`` keeps the rest.
    """
    order_ids = orders.select("order_id").distinct()
    product_ids = products.select("product_id").distinct()
    return items.join(order_ids, "order_id", "left_semi").join(product_ids, "product_id", "left_semi")
