"""Encode documents to token ids with a byte-level vocabulary, and decode them.

A word is split into bytes; of all neighbouring pieces, the pair that the
vocabulary ranks lowest is joined, until no pair is in the vocabulary.  Spark's
higher-order functions fold these merges over the pieces of each word, with
the ranks as a literal map.  Words that occur often are folded once and handed
to the tasks as a dictionary of at most ``DICTIONARY_WORDS`` entries; all
others are folded where they occur, so the ids don't depend on that bound.

Rules for odd rows: a null or empty text has no ids; strings such as
``<|endoftext|>`` are ordinary text; rows that repeat an id are encoded as
often as they occur; an empty table gives an empty result; a long text is
split part by part, and a single word of many thousand letters takes time in
proportion to the square of its length; further columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.slices import slices
from lumenstat.session import cut_lineage

#: White space as Unicode defines it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: How the vocabulary splits text into words before joining bytes.
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Runs that no word crosses.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: About a million characters, up to a place where a word ends before white space.
_PART = re.compile(f"(?s).{{1,{1 << 20}}}[{_SPACE}]*[^{_SPACE}]*")

DICTIONARY_WORDS = 1 << 19
_BUCKETS = 1 << 12
_KNOWN_CHUNKS = 100_000
_COUNTED_WORDS = 100_000
_RARE = "|"  # stands before and after the bytes of a word to be folded


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary of a rank file, by default the many-language one in the
    folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _chunks(text: str) -> Iterator[str]:
    for part in _PART.findall(text):
        yield from _CHUNK.findall(part)


def _counted(texts: Iterable[str], limit: int = _COUNTED_WORDS) -> Iterator[Counter[str]]:
    """Occurrences of the words of all texts, in counters that are handed on at
    about ``limit`` words, so that memory doesn't grow with the texts."""
    split = regex.compile(WORD).findall
    words: Counter[str] = Counter()
    chunks: Counter[str] = Counter()

    def split_chunks() -> None:
        for chunk, n in chunks.items():
            for word in split(chunk):
                words[word] += n
        chunks.clear()

    for text in texts:
        for part in _PART.findall(text):
            chunks.update(_CHUNK.findall(part))
            if len(chunks) >= limit:
                split_chunks()
                if len(words) >= limit:
                    yield words
                    words = Counter()
    split_chunks()
    yield words


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for part in slices(rows, "text") for text in part.column("text").to_pylist())
        for words in _counted(texts):
            columns = [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    texts = docs.select("text").where("text <> ''")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal.  Spark searches a map from its start, so pieces
    are dealt to many small maps.  Each byte is written as one character."""
    maps: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        maps[zlib.crc32(key.encode()) % _BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), "array<map<string,int>>")


def merged_ids(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a word, given as binary: ``array<int>``."""

    def with_map(maps: Column) -> Column:
        def rank(piece: Column) -> Column:
            return F.element_at(F.get(maps, (F.crc32(piece) % _BUCKETS).cast("int")), piece)

        def pair_rank(pieces: Column, i: Column) -> Column:
            return rank(F.concat(F.get(pieces, i), F.get(pieces, i + 1)))

        def join_lowest(state: Column, _: Column) -> Column:
            pieces, pairs = state["pieces"], state["pairs"]

            def join(at: Column) -> Column:  # pieces at - 1 and at become one
                joined = F.filter(
                    F.transform(pieces, lambda p, i: F.when(i == at - 1, F.concat(p, F.get(pieces, at))).otherwise(p)),
                    lambda p, i: i != at,
                )
                return _let(joined, lambda new: F.struct(new.alias("pieces"), rerank(new, at).alias("pairs")))

            def rerank(new: Column, at: Column) -> Column:
                touched = lambda i: (i == at - 1) | (i == at - 2)
                kept = F.filter(pairs, lambda p, i: i != at)
                return F.transform(kept, lambda p, i: F.when(touched(i), pair_rank(new, i)).otherwise(p))

            lowest = F.array_min(pairs)
            first = F.array_position(pairs, lowest).cast("int")
            return F.when(lowest.isNull(), state).otherwise(_let(first, join))

        pieces = F.split(F.decode(word, "ISO-8859-1"), "")
        begin = _let(
            pieces, lambda p: F.struct(p.alias("pieces"), F.transform(p, lambda _, i: pair_rank(p, i)).alias("pairs"))
        )
        steps = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
        return F.aggregate(steps, begin, join_lowest, lambda end: F.transform(end["pieces"], rank))

    return _let(_rank_map(ranks), with_map)


def _hex_ids(ids: Column) -> Column:
    """Ids as hex digits of little-endian unsigned 32-bit integers."""

    def turned(i: Column) -> Column:
        digits = F.lpad(F.hex(i), 8, "0")
        return F.concat(*[F.substring(digits, at, 2) for at in (7, 5, 3, 1)])

    return F.array_join(F.transform(ids, turned), "")


def frequent_words(counts: DataFrame, limit: int = DICTIONARY_WORDS) -> DataFrame:
    """The words that occur most, ``limit`` at most: all from some count on."""
    step = F.floor(4 * F.log2("n")).cast("int")
    kept, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # some 200 at most
        kept += row["count"]
        if kept > limit:
            break
        least = row["step"]
    return counts.where(step >= least if least is not None else F.lit(False))


class _Chunks(dict):
    """Hex ids of each chunk seen lately; words out of the dictionary stand as
    hex bytes between two marks."""

    def __init__(self, known: dict[str, str]):
        self.known, self.split = known, regex.compile(WORD).findall

    def __missing__(self, chunk: str) -> str:
        if len(self) >= _KNOWN_CHUNKS:
            self.clear()
        found = [self.known.get(w) or f"{_RARE}{w.encode('utf-8', 'replace').hex()}{_RARE}" for w in self.split(chunk)]
        self[chunk] = ids = "".join(found)
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: binary, four bytes an id,
    lowest first."""
    counts = cut_lineage(word_counts(docs))
    folded = frequent_words(counts, dictionary_words).select(
        "word", _hex_ids(merged_ids(F.encode("word", "UTF-8"), ranks)).alias("ids")
    )
    table = folded.toArrow()  # dictionary_words rows at most
    known = dict(zip(table["word"].to_pylist(), table["ids"].to_pylist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def look_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(shared.value)
        for part in slices(rows, "text"):
            ids = ["".join([chunks[c] for c in _chunks(text)]) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.string())], names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(look_up, f"doc_id {id_type}, ids string")
    parts = F.split("ids", re.escape(_RARE))  # every second one is a word to be folded
    fold = lambda part, i: F.when(i % 2 == 1, _hex_ids(merged_ids(F.unhex(part), ranks))).otherwise(part)
    return found.select("doc_id", F.unhex(F.array_join(F.transform(parts, fold), "")).alias("ids"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded``, of the form that :func:`encode` returns, with the bytes that
    the ids stand for as ``decoded``."""
    pieces = [piece for piece, _ in sorted(ranks.items(), key=lambda item: item[1])]

    def join(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "ids"):
            ids = [np.frombuffer(i, dtype="<u4").tolist() for i in part.column("ids").to_pylist()]
            decoded = pa.array([b"".join(map(pieces.__getitem__, i)) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(join, f"doc_id {id_type}, ids binary, decoded binary")
