"""Order-dependent operators.

Windows are partitioned by a key whose groups are bounded (a station-year, a
chunk of lines).  Orders over a whole table use range partitioning plus a
table of per-partition offsets, so no step puts all rows on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.session import cut_lineage


def lag_delta(df: DataFrame, by: Sequence[str], order: str, col: str, max_gap: int | None = None,
              gap: Column | None = None) -> DataFrame:
    """Add ``prev_<order>``, ``prev_<col>`` and ``delta`` = change of ``col``
    since the previous row of the group.  With ``max_gap``, pairs whose
    ``gap`` (default: days between dates) exceeds it get a null delta."""
    w = Window.partitionBy(*by).orderBy(order)
    out = df.withColumn(f"prev_{order}", F.lag(order).over(w)).withColumn(f"prev_{col}", F.lag(col).over(w))
    delta = F.col(col) - F.col(f"prev_{col}")
    if max_gap is not None:
        g = gap if gap is not None else F.datediff(F.col(order), F.col(f"prev_{order}"))
        delta = F.when(g <= max_gap, delta)
    return out.withColumn("delta", delta)


def forward_fill(df: DataFrame, by: Sequence[str], order: str, col: str, out: str | None = None) -> DataFrame:
    """Carry the last non-null ``col`` down each group (bounded groups only;
    for whole files see :func:`lumenstat.sources.blocks.carry_header`)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def prefix_sum(df: DataFrame, order: str, value: str, out: str = "before", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows strictly earlier under
    ``order`` (values of ``order`` must be distinct).

    Rows are range-partitioned on ``order``; a window inside each range
    partition gives the local running sum, and the totals of earlier
    partitions (one row per partition, broadcast) are added.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    # one row per partition
    offsets = totals.select("_part", (F.sum("_t").over(Window.orderBy("_part")) - F.col("_t")).alias("_off"))
    return with_local.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_off") + F.col("_local")).drop(
        "_part", "_local", "_off"
    )
