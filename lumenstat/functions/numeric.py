"""Numeric expressions: tolerant casts, thresholds and a guarded correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Published text to a double; blank or unparsable text becomes null."""
    return F.trim(_c(c).cast("string")).try_cast("double")


def to_long(c: Column | str) -> Column:
    """Published text to a 64-bit integer; unparsable text becomes null.

    Integral text is cast directly so that large sums keep every digit.
    """
    text = F.trim(_c(c).cast("string"))
    return text.try_cast("long")


def bucketize(c: Column | str, cuts: Sequence[float], labels: Sequence, closed: str = "left") -> Column:
    """Threshold ``c`` into ``len(cuts) + 1`` labelled classes.

    ``closed='left'``: class i holds ``cuts[i-1] <= c < cuts[i]``.
    ``closed='right'``: class i holds ``cuts[i-1] < c <= cuts[i]``.
    ``closed='open'``: values equal to a cut belong to no class (null).
    A null input gives null.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    x = _c(c)
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        if closed == "left":
            cond = x < cut
        elif closed == "right":
            cond = x <= cut
        elif closed == "open":
            cond = x < cut
        else:
            raise ValueError(f"unknown closed {closed!r}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    if closed == "open":
        on_cut = None
        for cut in cuts:
            on_cut = (x == cut) if on_cut is None else (on_cut | (x == cut))
        expr = F.when(on_cut, F.lit(None)).otherwise(expr)
    return F.when(x.isNull(), F.lit(None)).otherwise(expr)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation that is null, never NaN or an error, when
    either side is constant or there are fewer than two pairs.  Only rows where
    both values are present count."""
    xc, yc = _c(x), _c(y)
    both = xc.isNotNull() & yc.isNotNull()
    xx = F.when(both, xc.cast("double"))
    yy = F.when(both, yc.cast("double"))
    cov = F.covar_pop(xx, yy)
    sx, sy = F.stddev_pop(xx), F.stddev_pop(yy)
    r = F.try_divide(cov, sx * sy)
    # clamp the rounding overshoot of |r| slightly above 1
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((sx > 0) & (sy > 0), r)


def scaled(c: Column | str, factor: float = 10.0) -> Column:
    """Scaled integer (tenths, hundredths) to its value as a double."""
    return _c(c).cast("double") / F.lit(factor)
