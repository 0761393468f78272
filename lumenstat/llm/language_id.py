"""Language identification by compression.

Every language gets a dictionary of sample text.  A text is cut into pieces,
each piece is compressed with each dictionary, and the language whose
dictionary leaves the fewest bytes wins: text that looks like the samples
needs fewer literals.  Where the runner-up is nearly as good, the text is
rejected.

Rules for odd rows: a null text, or one without a letter, is ``und`` with
score 0 and rejected; ties go to the first language in code-point order; with
no labelled sample at all, every text is ``und``; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PIECE = 4096
#: Put before a short piece: zstandard stores tiny inputs as they are, which
#: would hide all matches with the dictionary.
PADDING = b" " * 256

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words of letters only, so that digits, symbols and shouting
    don't count."""
    return _NO_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass")


def sample_texts(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 64,
                 max_chars: int = 8192) -> dict[str, list[str]]:
    """A few texts of every language: the ``docs_per_language`` distinct ones
    that come first in hash order, each from its first letter on and at most
    ``max_chars`` characters long."""
    rows = (
        labelled.select(F.col(lang).alias("lang"), F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{max_chars - 1}}}", 0).alias("text"))
        .where("lang is not null and text != ''")
        .withColumn("order", F.xxhash64("text"))
    )
    first = Window.partitionBy("lang").orderBy("order")
    chosen = rows.select("lang", "order").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= docs_per_language)
    picked = rows.join(F.broadcast(chosen.drop("n")), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))
    found: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "order").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return found


def dictionaries(samples: dict[str, list[str]], dictionary_bytes: int = 32768) -> dict[str, bytes]:
    """One raw dictionary per language with letters in its sample.  A short
    sample makes a short dictionary, which saves fewer bytes: texts of that
    language are harder to tell, those of the others are not affected."""
    joined = {k: letters(" ".join(v)) for k, v in sorted(samples.items())}
    return {k: v[:dictionary_bytes] for k, v in joined.items() if v.strip()}


class Compressors:
    """Compressed sizes of a text under every language's dictionary.  Matches
    of four bytes count, about the length of a syllable."""

    def __init__(self, raw: dict[str, bytes]):
        self.languages = list(raw)
        self.compressors = []
        settings = zstandard.ZstdCompressionParameters(
            min_match=4, strategy=zstandard.STRATEGY_GREEDY, search_log=3, window_log=18, hash_log=16, chain_log=16,
            write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        for content in raw.values():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))

    def sizes(self, text: str) -> list[int]:
        data = letters(text)
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        pieces[-1] = PADDING + pieces[-1]
        return [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """``(language, score, margin)``.  The margin is the share of bytes by
        which the runner-up is larger; the score weighs the languages by the
        bytes they save on a piece of average length."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        sizes = self.sizes(text)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = [s for i, s in enumerate(sizes) if i != best]
        pieces = math.ceil(len(text) / PIECE)
        weight = sum(math.exp((sizes[best] - s) / (4.0 * pieces)) for s in sizes)
        margin = min(others) / sizes[best] - 1.0 if others else 1.0
        return self.languages[best], 1.0 / weight, margin


def identify(docs: DataFrame, raw: dict[str, bytes], keep: list[Column] | None = None, text: str = "text",
             min_margin: float = 0.005) -> DataFrame:
    """``keep`` columns (default ``doc_id``) with ``lang_pred``, ``score``,
    ``margin`` and ``accepted``, for the whole text of every row.

    ``raw`` is bounded by the number of languages times the dictionary size;
    it travels with the tasks' code.
    """
    keep = keep or [docs["doc_id"]]
    rows = docs.select(*keep, docs[text].alias("_text"))
    names = rows.columns[:-1]

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Compressors(raw)
        for batch in batches:
            found = [model.classify(t) for t in batch["_text"]]
            out = batch[names].copy()
            for i, name in enumerate(("_lang", "_score", "_margin")):
                out[name] = pd.Series([f[i] for f in found], index=out.index, dtype="object" if i == 0 else "float64")
            yield out

    schema = rows.drop("_text").schema.add("_lang", "string").add("_score", "double").add("_margin", "double")
    accepted = (F.col("_lang") != UNDETERMINED) & (F.col("_margin") >= min_margin)
    return rows.mapInPandas(classify, schema).select(
        *[F.col(n) for n in names], F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"),
        F.col("_margin").alias("margin"), accepted.alias("accepted"),
    )
