"""Column expressions.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from lumenstat.functions.dates import day_of_year, epoch_seconds_to_date, yyyymmdd_to_date, yyyymmdd_year_range
from lumenstat.functions.numeric import bucketize, safe_corr, to_double, to_long
from lumenstat.functions.arrays import array_pairs

__all__ = [
    "array_pairs",
    "bucketize",
    "day_of_year",
    "epoch_seconds_to_date",
    "safe_corr",
    "to_double",
    "to_long",
    "yyyymmdd_to_date",
    "yyyymmdd_year_range",
]
