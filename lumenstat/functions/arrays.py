"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_pairs(c: Column | str) -> Column:
    """All two-element combinations ``(a[i], a[j])`` with ``i < j`` as an array
    of ``struct(src, dst)``.  On a sorted array of distinct values every pair
    has ``src < dst``.  Fewer than two elements give an empty array."""
    arr = _c(c)
    n = F.size(arr)
    return F.when(n < 2, F.array().cast("array<struct<src:string,dst:string>>")).otherwise(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.transform(
                    F.slice(arr, i + 1, n - i),
                    lambda y: F.struct(F.element_at(arr, i).alias("src"), y.alias("dst")),
                ),
            )
        )
    )
