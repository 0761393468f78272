"""Pack tokenized documents into as few training sequences as possible.

Documents end with a separator id.  Longer ones than a sequence are cut into
full pieces, the first of which may be shorter.  Pieces are dealt to tasks of
bounded size; each packs its own best-fit decreasing, and dual feasible
functions give the fewest sequences that any packing of the same pieces needs.
Sequences with a gap return their pieces, which meet those of other tasks and
are packed again, until the total reaches the bound for the whole corpus or a
round saves nothing.

Rules for odd rows: a null text counts as empty and gives one piece, the
separator; rows that repeat a ``doc_id`` are packed as often as they occur; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.session import cut_lineage

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode defines it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the space before it, or a run of white space: no token crosses these.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_CHARS_AT_ONCE = 1 << 20
_KNOWN_CHUNKS = 400_000
_PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


class _Encoder(dict):
    """Token ids, as little-endian bytes, of every chunk seen lately."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _KNOWN_CHUNKS:
            self.clear()
        self[chunk] = ids = np.array(self.encode(chunk), dtype="<u4").tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        found, at, width = [], 0, _CHARS_AT_ONCE
        while at < len(text):
            chunks = _CHUNK.findall(text, at, at + width)
            if at + width < len(text):
                cut = chunks.pop()  # may go on beyond the window
                if not chunks:
                    width *= 2
                    continue
                at += width - len(cut)
            else:
                at = len(text)
            found.append(b"".join([self[c] for c in chunks]))
            width = _CHARS_AT_ONCE
        return b"".join(found)


def piece_bounds(ids: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document of ``ids`` ids."""
    first = (ids - 1) % capacity + 1
    return [(0, first), *((s, capacity) for s in range(first, ids, capacity))]


def token_pieces(docs: DataFrame, ranks_path: str | None = None, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every
    piece.  ``ranks_path`` names a byte-level vocabulary of merge ranks; by
    default the 50k one in the folder ``TOKENIZER_DIR``."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    end = np.array([separator], dtype="<u4").tobytes()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _Encoder(ranks)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"].tolist(), strict=True):
                ids = encoder.ids(text or "") + end
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {id_type}, {_PIECE}")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """``(sequence, offset, free)``: where each piece goes, longest first, each
    into the fullest sequence that still has room; and what stays free."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        free[at] = room - need
        if free[at]:
            with_room[free[at]].append(at)
            rooms |= 1 << free[at]
    return sequence, offset, free


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences for ``counts[n]`` pieces of length n.

    Each dual feasible function rounds lengths over ``capacity - t`` up to a
    whole sequence and those under t down to nothing; the best t counts.
    """
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    t = np.arange(0, capacity // 2 + 1)
    below = np.where(t > 0, total[t - 1], 0)
    whole = number[capacity] - number[capacity - t]
    return int((whole + -(-(total[capacity - t] - below) // capacity)).max())


def _packer(capacity: int, number: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pack the pieces of one task and say which sequences are ``open``: they
    give their pieces back.  If the bound certifies the task's count, only the
    emptiest sequence does."""

    def pack_task(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "doc_id", "piece"])
        lengths = rows["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        room = np.array(free, dtype=np.int64)
        opened = room > 0
        if len(room) == fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity):
            opened &= np.arange(len(room)) == room.argmax()
        first = ((number << 20) + int(rows["task"].iloc[0])) << 24
        return rows.assign(sequence_id=first + sequence, offset=offset, open=opened[sequence])

    return pack_task


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.  Every sequence is
    filled without gaps from offset 0 and holds at most ``capacity`` ids."""
    pieces = cut_lineage(pieces)
    columns = pieces.columns
    whole = pieces.where(F.col("length") == capacity).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    loose = pieces.where(F.col("length") < capacity)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in loose.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():  # a row per length
        counts[row["length"]] = row["n"]
    bound, waiting = fewest_sequences(counts, capacity), int(counts.sum())

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    schema = f"{types}, task bigint, sequence_id bigint, offset bigint, open boolean"
    settled, last, used, number = whole, None, math.inf, 0
    while waiting:
        tasks = math.ceil(waiting / pieces_per_task)
        # by row, so that copies of a text spread over all tasks and meet other lengths
        row = F.xxhash64(F.monotonically_increasing_id(), F.lit(number))
        dealt = loose.select(*columns, F.pmod(row, F.lit(tasks)).alias("task"))
        packed = cut_lineage(dealt.groupBy("task").applyInPandas(_packer(capacity, number), schema))
        begins = F.col("offset") == 0
        sequences, opened, returned = packed.agg(
            F.count(F.when(begins, 1)), F.count(F.when(begins & F.col("open"), 1)), F.count(F.when(F.col("open"), 1))
        ).first()
        if sequences >= used:
            break  # the exchange saved nothing, so the packing before it stays
        if last is not None:
            settled = settled.unionByName(last.where("not open").select(*whole.columns))
        last, used, bound = packed, opened, bound - (sequences - opened)
        if tasks == 1 or opened <= bound:
            break
        loose, waiting, number = packed.where("open"), returned, number + 1
    return settled if last is None else settled.unionByName(last.select(*whole.columns))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and pack their pieces."""
    return pack(token_pieces(docs, ranks_path, capacity), capacity)
