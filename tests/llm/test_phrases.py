"""Phrases and scores compared with counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lumenstat.llm import phrases, queries


def brute_force(rows, least=30, top=2000):
    """Everything :func:`phrases.collocations` returns, for ``(lang, text)``."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", tuple(words[i : i + n])] += 1
    candidates = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = Counter()
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inside[lang, words[i : i + n]] = max(inside[lang, words[i : i + n]], a)
    found = []
    for (lang, words), a in candidates.items():
        if 100 * inside[lang, words] >= 80 * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with set phrases, punctuation, odd spaces and case."""
    rng = random.Random(8)
    sets = ["New York City", "à la carte menu", "in\tspite  of", "one two three four five", "çA Va"]
    rows = []
    for _ in range(400):
        words = [rng.choice([*sets, *"abcdefghijklm", "a.b", "x;", "y\n", "z\x0b"]) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "fr", None]), " ".join(words)))
    return [*rows, *rows[:40], ("en", None), ("en", ""), ("de", " . \n"), ("en", "same words again, " * 3000)]


@pytest.mark.parametrize("sample", [0.0, 1.0])
def test_same_as_brute_force_whatever_the_sample_holds(spark, texts, sample):
    docs = spark.createDataFrame(texts, "lang string, text string")
    got = phrases.collocations(docs, sample=sample, bits_log2=18).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(texts))


def test_full_bitmap_and_small_limit(spark, texts):
    docs = spark.createDataFrame(texts, "lang string, text string")
    got = phrases.collocations(docs, least=60, top=5, bits_log2=6).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(texts, least=60, top=5))


def test_report_over_a_folder(spark, texts, tmp_path):
    rows = [(i, text, lang, "s", 1) for i, (lang, text) in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, f int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.common_phrases(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(texts))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_score_is_exact_beyond_64_bits(spark):
    big = 3 * 10**15
    rows = [("en", "a b", big), ("en", "a", big), ("en", "b", big + 1)]
    row = phrases.scored(spark.createDataFrame(rows, "lang string, phrase string, f bigint")).first()
    assert row["score"] == 2_000_000 * big // (2 * big + 1)


def test_two_passes_suffice_whatever_the_sample_missed(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "one two three four, " * 40)], "lang string, text string")
    passes, read = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, *args, **more: passes.append(1) or read(self, *args, **more))
    found = phrases.frequent_phrases(docs, sample=0.0, bits_log2=18)
    assert len(passes) == 3  # the sample and two passes over all texts
    assert {(r["phrase"], r["f"]) for r in found.collect()} >= {("one two three four", 40), ("", 160)}


def test_counted_hashes_are_short():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, size=1000, dtype=np.uint64)
    rows = phrases._hash_counts(np.concatenate([hashes, hashes])).to_pydict()
    assert len(rows["hash"]) == 1000 and set(rows["f"]) == {2}
    assert not any(h & 0xFFFFFF for h in rows["hash"])
