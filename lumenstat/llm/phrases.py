"""Find word pairs, triples and quadruples that belong together.

Phrases are counted by Toivonen's method.  A sample of the documents proposes
phrases.  One pass over all documents then counts these and their negative
border: every phrase whose two parts, without its last or its first word, are
proposed or single words.  This pass counts 64-bit hashes, so that rare phrases,
which are most of the border, never leave a task as text.  A second pass counts
the text of the frequent ones exactly, together with the closure of what the
sample missed: phrases not counted before, all of whose parts can be frequent.
So two passes suffice, and the counts are exact whatever the sample held.

Both sets of phrases travel to the tasks as bitmaps of fixed size.  Phrases that
share a bit with another are counted too, which costs time but changes no
result.

A phrase never crosses punctuation or a line end.  Its score is low if its
parts often stand apart.  A phrase is dropped if most of its occurrences lie
in one longer phrase.

Rules for odd rows: a null text counts as empty; a null language is ``und``;
rows that repeat an id count each time; an empty table gives an empty result;
long texts are read part by part, cut at punctuation; further columns are
ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.llm.slices import slices
from lumenstat.llm.word_hash import mix, word_hashes
from lumenstat.session import cut_lineage

LONGEST = 4
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
#: About a million characters, up to a break.
_PART = re.compile(f"(?s).{{1,{1 << 20}}}[^.,;:!?\n-\r]*")
_SALTS = 64
#: Hashes are counted by their upper 40 bits, since the rest would only fill the shuffle.
_COUNTED = np.uint64((1 << 64) - (1 << 24))


class _Bits:
    """A set of phrases, of which each sets one bit out of a fixed number."""

    def __init__(self, size_log2: int):
        self.shift = np.uint64(64 - size_log2)
        self.words = np.zeros(1 << (size_log2 - 6), dtype=np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> self.shift
        return (self.words[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) != 0


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases, each with the word that follows it."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words)


class _Words:
    """The words of a text in order, with a mark wherever a piece ends."""

    def __init__(self, lang: str, text: str):
        text = _BREAK.sub(b" . ", text.encode("utf-8", "replace").lower() + b".")
        self.tokens = text.split()  # no word holds a "."
        self.codes, self.distinct = pd.factorize(np.array(self.tokens, dtype=object))
        self.inside = np.array([w != b"." for w in self.distinct])[self.codes]
        hashes, _ = word_hashes([b" ".join(self.distinct).decode()])
        self.hashes = mix(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))[self.codes]

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, hashes and a mask of those that lie within a piece, for each length."""
        hashes, inside = self.hashes, self.inside
        yield 1, hashes, inside
        for length in range(2, LONGEST + 1):
            if len(inside) < 2:
                return
            hashes, inside = _longer(hashes[:-1], self.hashes[length - 1 :]), inside[:-1] & inside[1:]
            yield length, hashes, inside


def _both_parts(held: np.ndarray) -> np.ndarray:
    """Whether a phrase without its last and without its first word is held."""
    return held[:-1] & held[1:]


def _texts_by_language(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    for part in slices(rows, "text"):
        texts: dict[str, list[str]] = defaultdict(list)
        for lang, text in zip(*[part.column(c).to_pylist() for c in ("lang", "text")], strict=True):
            texts[lang].append(text)
        for lang, own in texts.items():
            for piece in _PART.finditer("\n".join(own)):
                yield lang, _Words(lang, piece[0])


def _hash_counts(hashes: np.ndarray) -> pa.RecordBatch:
    """``hash``, cut to the bits that are counted, and ``f``, how often it occurs."""
    codes, distinct = pd.factorize(hashes & _COUNTED)
    counts = np.bincount(codes, minlength=len(distinct))
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())], names=["hash", "f"])


def _often(texts: DataFrame, least: int, bits_log2: int, known: _Bits | None = None) -> _Bits:
    """The phrases found ``least`` times or more, among words and the phrases
    whose parts are both in ``known`` (all phrases without it).  Phrases are
    counted by their hashes, so a few rarer ones may be held as well."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _texts_by_language(rows):
            found, held = [], None
            for _, hashes, inside in words.phrases():
                found.append(hashes[inside if held is None else inside & _both_parts(held)])
                held = None if known is None else known.holds(hashes)
            yield _hash_counts(np.concatenate(found))

    bits = _Bits(bits_log2)
    often = texts.mapInArrow(count, "hash bigint, f bigint").groupBy("hash").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    slot = F.shiftrightunsigned("hash", 64 - bits_log2)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = (
        often.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("at"))
        .agg(F.bit_or(bit).alias("bits"))
        .toPandas()  # a row for each word of the bitmap at most
    )
    bits.words[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return bits


def _count_exactly(texts: DataFrame, known: _Bits, often: _Bits) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of every phrase that can be frequent: its
    parts can be, and it is in ``often`` or was not counted for it."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _texts_by_language(rows):
            phrases, counts = [b""], [np.array([words.inside.sum()])]
            able = held = None
            for length, hashes, inside in words.phrases():
                take = inside & often.holds(hashes)
                if length > 1:
                    take = inside & _both_parts(able) & (often.holds(hashes) | ~_both_parts(held))
                able, held = take, known.holds(hashes)
                at = np.flatnonzero(take)
                if not len(at):
                    break
                key = words.codes[at]
                for i in range(1, length):
                    key, _ = pd.factorize(key * len(words.distinct) + words.codes[at + i])
                key, distinct = pd.factorize(key)
                first = np.zeros(len(distinct), dtype=np.int64)
                first[key[::-1]] = at[::-1]
                phrases += [b" ".join(words.tokens[i : i + length]) for i in first.tolist()]
                counts.append(np.bincount(key))
            columns = [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "f"])

    found = texts.mapInArrow(count, "lang string, phrase string, f bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = 30, sample: float = 1 / 16, bits_log2: int = 25) -> DataFrame:
    """``lang``, ``phrase`` and exact ``f`` of all phrases of one to four words
    with ``f >= least``.  The empty phrase counts all words of a language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    in_sample = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(sample * (1 << 20))
    known = _often(texts.where(in_sample), max(2, int(least * sample)), bits_log2)
    often = _often(texts, least, bits_log2, known)
    return cut_lineage(_count_exactly(texts, known, often).where((F.col("f") >= least) | (F.col("phrase") == "")))


def _joined(words: Column, begin: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of phrases of two
    words and more: how often it occurs and how often the two parts at its
    weakest place do.  The score is 1,000,000 if the parts occur only together."""
    words = F.split("phrase", " ")
    cuts = (
        frequent.withColumns({"words": words, "a": F.col("f")})
        .where(F.size("words") > 1)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .select(
            "lang",
            "phrase",
            "a",
            "k",
            _joined(F.col("words"), 1, F.col("k")).alias("first"),
            _joined(F.col("words"), F.col("k") + 1, F.size("words")).alias("rest"),
        )
    )
    firsts = frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")  # may pass 64 bits before the division
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    both = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    return both.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inner_phrases(frequent: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``: the count of the most frequent
    phrase that holds this one and more words."""
    ranges = "transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' ')))"
    return (
        frequent.withColumn("words", F.split("phrase", " "))
        .where(F.size("words") > 2)
        .select("lang", "f", F.explode(F.flatten(F.expr(ranges))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, top: int = 2000, **mining) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A phrase is dropped if
    a longer one accounts for ``inside_percent`` of its occurrences."""
    frequent = frequent_phrases(docs, least, **mining)
    sizes = frequent.where("phrase = ''").select("lang", F.col("f").alias("n"))
    frequent = frequent.where("phrase <> ''")
    apart = F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True))
    kept = scored(frequent).join(inner_phrases(frequent), ["lang", "phrase"], "left").where(apart).drop("longer")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order)))
    final = best.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    )
    return (
        final.where(F.col("rank") <= top)
        .join(F.broadcast(sizes), "lang")  # a row for each language
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
