"""Aggregation operators.

All are built-in aggregates with partial (map-side) aggregation, so a hot
grouping key is combined on every mapper before the shuffle and never lands
on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _cols(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def count_distinct(df: DataFrame, col: str, by: Sequence[str] = (), alias: str = "distinct") -> DataFrame:
    """Exact distinct count of ``col``, global or per ``by``."""
    by = _cols(by)
    agg = F.count_distinct(col).alias(alias)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def value_counts(df: DataFrame, cols: Sequence[str] | str, alias: str = "rows") -> DataFrame:
    """Rows per distinct value of ``cols``."""
    return df.groupBy(*_cols(cols)).agg(F.count(F.lit(1)).alias(alias))


def arg_max(df: DataFrame, by: Sequence[str], order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """Per group, the ``keep`` columns of the row that is largest under
    ``order`` (a list of Columns compared left to right; wrap a column in
    ``-`` or use :func:`desc_key` for a smaller-wins tiebreak)."""
    by = _cols(by)
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*order)).alias("_best")
    out = df.groupBy(*by).agg(picked) if by else df.agg(picked)
    return out.select(*by, *[F.col("_best").getField(c).alias(c) for c in keep])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` first rows under ``order`` (a total order: give tiebreaks).

    Planned as ``TakeOrderedAndProject``: every task keeps its own best k and
    only those reach the final merge.  ``rank_col`` numbers the rows from 1.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # a window over at most k rows
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def weighted_mean(x: Column | str, w: Column | str) -> Column:
    """Aggregate: ``sum(x * w) / sum(w)`` over rows where both are present;
    null when the weight sum is 0."""
    xc = F.col(x) if isinstance(x, str) else x
    wc = F.col(w) if isinstance(w, str) else w
    both = xc.isNotNull() & wc.isNotNull()
    return F.try_divide(F.sum(F.when(both, xc * wc)), F.sum(F.when(both, wc)))


def upper_median(col: str) -> Column:
    """Aggregate: the value at zero-based index ``floor(n / 2)`` of the sorted
    non-null values of column ``col`` (the upper median for even n).

    ``percentile_disc`` over the descending order picks exactly that element:
    for n = 4 the third value, for n = 5 the middle one.  Its buffer holds one
    entry per distinct value, not per row.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}` DESC)")


def histogram(df: DataFrame, col: str, lo: float, hi: float, n: int, by: Sequence[str] = (),
              groups: DataFrame | None = None) -> DataFrame:
    """Counts in ``n`` even bins over ``[lo, hi]``; bin i covers
    ``[lo + i*w, lo + (i+1)*w)``, the last bin also holds ``hi``; values
    outside are dropped.  Empty bins are kept with count 0.

    ``groups`` lists the group keys to emit when ``by`` is given (defaults to
    the keys present in ``df``).  The bin axis comes from ``spark.range``, so
    no bin list travels through the driver.
    """
    by = _cols(by)
    width = (hi - lo) / n
    x = F.col(col).cast("double")
    b = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    b = F.when(x == F.lit(hi), F.lit(n - 1)).otherwise(b)
    counted = (
        df.where((x >= lo) & (x <= hi))
        .select(*by, b.alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    axis = df.sparkSession.range(n).select(F.col("id").cast("int").alias("bin"))
    if by:
        keys = groups if groups is not None else df.select(*by).distinct()
        # one row per (group, bin): the bin axis is attached by a generator,
        # not a join, so the result stays partitioned by group
        axis = keys.select(*by, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"))
    out = axis.join(counted, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def pivot_measures(df: DataFrame, keys: Sequence[str], name: str, value: str, names: Sequence[str],
                   agg=F.max, require_all: bool = False) -> DataFrame:
    """Long to wide: one column per entry of ``names`` holding ``agg(value)``
    of the rows whose ``name`` equals it.  ``require_all`` keeps only groups
    where every measure is present.  Written as conditional aggregation, so it
    is one hash aggregate with no pivot-value discovery pass."""
    cols = [agg(F.when(F.col(name) == n, F.col(value))).alias(n) for n in names]
    out = df.where(F.col(name).isin(list(names))).groupBy(*keys).agg(*cols)
    if require_all:
        cond = None
        for n in names:
            cond = F.col(n).isNotNull() if cond is None else cond & F.col(n).isNotNull()
        out = out.where(cond)
    return out


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation (null below 2), min, max as
    typed doubles, in one aggregation pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    return df.agg(F.array(*aggs).alias("_d")).select(F.inline("_d"))
