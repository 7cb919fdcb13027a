"""Exact global ranking at any scale.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into
one task. Instead the rows are range-partitioned on the full sort key (the
tie-breaking id included, so a heavily tied metric still spreads across
partitions) and sorted within each partition; every row records its
partition and its index inside it. Range bounds are sampled, so that layout
is fixed by writing it once as a Parquet table in the shared checkpoint
folder (``spark.checkpoint.dir``), which also cuts the lineage and survives
lost executors. Each partition's row count is then prefix-summed into an
offset (one row per partition, broadcast), and a row's position is its
partition's offset plus its index inside the partition.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rupeelens.sources.warehouse import checkpoint_root

_PART = "_rank_part"
_ROW = "_rank_row"
_OFFSET = "_rank_offset"
_TOTAL = "_rank_total"


def _num_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    n = int(conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    out: str = "position",
    num_partitions: int | None = None,
    total: str | None = None,
    within: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number all rows of ``df`` 1..N in the order ``order_by``, gaplessly.

    ``order_by`` must be a total order (end it with a unique key) for the
    positions to be reproducible. The returned DataFrame reads from the
    table written to the checkpoint folder, so its lineage is short.
    With ``total`` set, the number of rows N is added as that column.
    ``within`` changes or drops rows once they are dealt out by ranges of
    ``order_by`` and before they are numbered. It may group by these columns,
    which moves no row again, but must not move rows otherwise.
    """
    spark = df.sparkSession
    stored_at = f"{checkpoint_root(spark).rstrip('/')}/rank-{uuid.uuid4().hex}"
    n = num_partitions or _num_partitions(df)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranges = df.repartitionByRange(n, *order)
    laid_out = (
        (within(ranges) if within else ranges)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # The lower 33 bits of monotonically_increasing_id are the row's
        # index within its partition.
        .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    laid_out.write.option("compression", "zstd").parquet(stored_at)
    laid_out = spark.read.parquet(stored_at)
    counts = laid_out.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: an unpartitioned window over it is cheap.
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            _OFFSET
        ),
        F.sum("_n").over(Window.partitionBy()).alias(_TOTAL),
    )
    ranked = laid_out.join(F.broadcast(offsets), _PART).withColumn(
        out, (F.col(_OFFSET) + F.col(_ROW) + 1).cast("long")
    )
    if total:
        ranked = ranked.withColumn(total, F.col(_TOTAL).cast("long"))
    return ranked.drop(_PART, _ROW, _OFFSET, _TOTAL)


def ntile_from_position(position: Column, n: Column, tiles: int = 4) -> Column:
    """SQL ``NTILE(tiles)`` from a 1-based position among ``n`` rows.

    With ``q = n div tiles`` and ``m = n mod tiles`` the first ``m`` tiles
    hold ``q + 1`` rows and the others ``q``.
    """
    q = F.floor(n / tiles)
    m = n - q * tiles
    return (
        F.when(position <= m * (q + 1), F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(F.floor((position - 1 - m) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def quantile_bucket(position: Column, n: Column, buckets: int = 4) -> Column:
    """Bucket of a 1-based position among ``n`` rows when rank is cut into equal-width quantiles.

    ``max(1, floor((buckets*(r-1) + n - 2) / (n - 1)))`` for n >= 2, and 1 for
    a single row; for n = 6 and four buckets this gives 1,1,2,3,4,4.
    """
    raw = F.floor((F.lit(buckets) * (position - 1) + n - 2) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")
