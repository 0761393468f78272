"""Cuts, forms and round trips of the fill-in-middle transformation."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lumenstat.llm import fill_middle, queries

# Made-up texts: one-byte, mixed and wide characters, in all three kinds of containers.
_RNG = random.Random(4)
TEXTS = [
    "plain words only " * 20,
    "".join(_RNG.choice("aé漢😀 ") for _ in range(3000)),
    "".join(_RNG.choice("ab漢") for _ in range(90_000)),
    "x" * 70_000 + "é" * 3,
    "é",
    "áb\x00c",
]


@pytest.mark.parametrize("text", TEXTS)
def test_boundaries_select_like_a_scan(text):
    places = fill_middle.BoundarySet(text.encode())
    assert len(places) == len(text)
    for k in {0, 1, len(text) // 3, len(text) // 2, len(text) - 1, len(text)} | {_RNG.randrange(len(text)) for _ in range(50)}:
        assert places.select(k) == len(text[:k].encode())


def test_all_kinds_of_containers_are_used():
    kinds = {type(c).__name__ for t in TEXTS for c in fill_middle.BoundarySet(t.encode()).containers}
    assert kinds == {"_Runs", "_List", "_Bitmap"}


def expected(doc_id: int, text: str | None):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in fill_middle.MARKS) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_matches_a_plain_version(spark, documents, tmp_path):
    odd = [None, "", "has <M> inside", "<P", "<S><", "\n\n", "M>"]
    rows = [(i, (TEXTS + odd)[i % (len(TEXTS) + len(odd))], "s") for i in range(130)]
    rows += rows[:3]  # repeated rows
    documents(rows, {"form": "clash", "output": 1}).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.filled_middles(spark, str(tmp_path)).collect()
    want = []
    for i, text, _ in rows:
        n, form, prefix, middle, output = expected(i, text)
        want.append((i, n, form, prefix, middle, sha(output), sha(text or "")))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_null_id(spark, documents):
    assert fill_middle.fill_in_middle(documents([])).count() == 0
    row = fill_middle.fill_in_middle(documents([(None, "some text", "s")])).first()
    assert row["doc_id"] is None and row["n"] == 9


def test_other_marks_and_shares(spark, documents):
    docs = documents([(i, f"text {i} with more words", "s") for i in range(50)])
    marks = ("[p]", "[s]", "[m]")
    out = fill_middle.fill_in_middle(docs, seed=7, plain_percent=0, spm_percent=100, marks=marks)
    assert {r["form"] for r in out.select("form").distinct().collect()} == {"spm"}
    back = out.select("doc_id", fill_middle.restored_text(F.col("output"), F.col("form"), marks).alias("back"))
    assert back.join(docs, "doc_id").where("back <> text").count() == 0
