"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two characters drawn from its id.  Its three parts then
follow each other as prefix, suffix, middle (form ``psm``) or as suffix,
prefix, middle (``spm``), each after its own mark; some documents stay
``plain``.  The places where characters begin in the UTF-8 bytes of a text are
held in a compressed set, which finds the n-th of them without walking the
text: one range for each stretch of one-byte characters, else a list or a
bitmap per 65,536 bytes.

Rules for odd rows: a null text counts as empty; empty texts, and texts that
hold one of the marks themselves, stay plain, so every output can be turned
back; a null id is drawn like the empty id; rows that repeat an id are cut at
the same share of their length; an empty table gives an empty result; texts of
any length are cut whole, one at a time; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_CONTAINER = 1 << 16
_LIST_LIMIT = 4096  # a longer list takes more room than a bitmap
_SET_BITS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class _Runs:
    """Ranges of successive values."""

    def __init__(self, firsts: np.ndarray, lengths: np.ndarray):
        self.firsts = firsts.astype(np.uint16)
        self.before = np.cumsum(lengths) - lengths

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.firsts[run]) + k - int(self.before[run])


class _List:
    """The values themselves, in order."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class _Bitmap:
    """One bit for each possible value, with the count up to each byte."""

    def __init__(self, values: np.ndarray):
        present = np.zeros(_CONTAINER, dtype=bool)
        present[values] = True
        self.bits = np.packbits(present)
        self.upto = np.cumsum(_SET_BITS[self.bits], dtype=np.uint32)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.upto, k, side="right"))
        rest = k - (int(self.upto[at - 1]) if at else 0)
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bits[at : at + 1]))[rest])


def _container(values: np.ndarray) -> _Runs | _List | _Bitmap:
    """The form that takes the least room for sorted ``values``."""
    breaks = np.flatnonzero(np.diff(values) != 1) + 1
    if 2 * (len(breaks) + 1) <= min(len(values), _LIST_LIMIT):
        starts = np.concatenate([[0], breaks])
        return _Runs(values[starts], np.diff(np.append(starts, len(values))))
    return _List(values) if len(values) <= _LIST_LIMIT else _Bitmap(values)


class BoundarySet:
    """The byte offsets at which the characters of a UTF-8 text begin."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.containers: list[_Runs | _List | _Bitmap] = []
        counts = []
        for base in range(0, len(text), _CONTAINER):
            part = np.frombuffer(text, dtype=np.uint8, offset=base, count=min(_CONTAINER, len(text) - base))
            begins = np.flatnonzero((part & 0xC0) != 0x80)
            self.containers.append(_container(begins))
            counts.append(len(begins))
        self.upto = np.cumsum(counts, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """Offset of the character with ``k`` others before it; the length of
        the text for ``k`` equal to the number of characters."""
        if k >= len(self):
            return self.size
        at = int(np.searchsorted(self.upto, k, side="right"))
        return at * _CONTAINER + self.containers[at].select(k - (int(self.upto[at - 1]) if at else 0))


def rearrange(text: bytes, draws: Sequence[int], plain_percent: int, spm_percent: int, marks: Sequence[bytes]) -> tuple:
    """``(output, form, characters, prefix_chars, middle_chars)`` of one text."""
    places = BoundarySet(text)
    n = len(places)
    if n == 0 or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
        return text, "plain", n, None, None
    first, second = sorted(d % (n + 1) for d in draws[:2])
    a, b = places.select(first), places.select(second)
    prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
    if draws[3] % 100 < spm_percent:
        return suffix + prefix + middle, "spm", n, first, second - first
    return prefix + suffix + middle, "psm", n, first, second - first


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, marks: Sequence[str] = MARKS
) -> DataFrame:
    """``doc_id``, ``output``, ``form``, ``n``, ``prefix_chars`` and
    ``middle_chars`` of every document.  The same id and seed always give the
    same draws."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    coded_marks = [m.encode() for m in marks]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, drawn in zip(batch.column("text"), batch.column("digest").to_pylist(), strict=True):
                draws = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
                found.append(rearrange(text.as_py(), draws, plain_percent, spm_percent, coded_marks))
            output, form, n, prefix, middle = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(output, pa.binary()), pa.array(form, pa.string())]
                + [pa.array(c, pa.int64()) for c in (n, prefix, middle)],
                names=["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"],
            )

    coded = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), digest.alias("digest"))
    schema = f"doc_id {id_type}, output binary, form string, n bigint, prefix_chars bigint, middle_chars bigint"
    return coded.mapInArrow(cut, schema).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks))
    after_mark = [F.get(parts, F.lit(i)) for i in (1, 2, 3)]
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(after_mark[0], after_mark[2], after_mark[1]))
        .otherwise(F.concat(after_mark[1], after_mark[2], after_mark[0]))
    )
