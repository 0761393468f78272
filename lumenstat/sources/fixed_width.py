"""Fixed-width text: cut fields at offsets and type them without failing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A field at zero-based, end-exclusive positions ``[start, end)``."""

    name: str
    start: int
    end: int
    type: str = "string"  # "string", "double", "int", "long"


def cut(line: Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` of ``line`` trimmed of spaces; a field past
    the end of a short line is empty."""
    return F.trim(F.substring(line, start + 1, end - start))


def typed(text: Column, type_name: str) -> Column:
    """Empty text is null; numbers that do not parse are null."""
    if type_name == "string":
        return F.when(F.length(text) > 0, text)
    return text.try_cast(type_name)


def scan_fixed_width(df: DataFrame, fields: Sequence[Field], line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One typed column per field cut from ``line_col``."""
    line = F.col(line_col)
    return df.select(*keep, *[typed(cut(line, f.start, f.end), f.type).alias(f.name) for f in fields])


def layout_fields(layout_rows: Sequence[tuple[int, str, int]], base: int = 1) -> list[Field]:
    """Fields from a layout table of ``(start, name, length)``; ``base`` is the
    numbering of ``start`` (1 for one-based layouts)."""
    out = []
    for start, name, length in layout_rows:
        s = int(start) - base
        out.append(Field(str(name), s, s + int(length), "double"))
    return out


def scan_fixed_width_layout(df: DataFrame, layout: DataFrame, base: int = 1, missing: float | None = -1.0,
                            line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Cut ``line_col`` into double columns whose names and offsets come from
    ``layout`` (columns ``start``, ``name``, ``length``).

    The layout is a small dimension table of column definitions; it is
    collected once to generate a single ``select``, so the records are cut in
    one pass on the executors.  A field that is blank, unparsable or past the
    end of a short line becomes ``missing`` (null when ``missing`` is None).
    """
    rows = [(r["start"], r["name"], r["length"]) for r in layout.select("start", "name", "length").collect()]
    fields = layout_fields(rows, base=base)
    line = F.col(line_col)
    cols = []
    for f in fields:
        v = cut(line, f.start, f.end).try_cast("double")
        if missing is not None:
            v = F.coalesce(v, F.lit(float(missing)))
        cols.append(v.alias(f.name))
    return df.select(*keep, *cols)
