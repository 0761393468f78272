"""Token ids compared with the tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from lumenstat.llm import packing, queries, slices, token_ids

# Made-up texts: contractions, digits, symbols, odd white space, other scripts, one long word.
TEXTS = [
    None,
    "",
    " ",
    "The dogs aren't here, they'll say: it's 12345 o'clock!!  \n\n  Next\tline    x",
    "a" * 700,
    "=" * 80 + "\n" + "-" * 33,
    "naïve café 漢字かな混じり文 Ελληνικά 😀😀 <|endoftext|>",
    "x\x1cy\x85z　 |pipe| ||",
    "\n \n  \n",
]


@pytest.fixture(scope="module")
def ranks():
    return token_ids.read_ranks()


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return tiktoken.Encoding("own", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_report_matches_the_tokenizer(spark, documents, tokenizer, tmp_path):
    rng = random.Random(3)
    noise = ["".join(rng.choice("abeinrst éñ,.'12\n") for _ in range(rng.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(TEXTS + noise)]
    rows += rows[3:5]  # repeated rows
    documents(rows, {"ids": "clash", "word": 1}).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.encoded_documents(spark, str(tmp_path)).collect()
    want = []
    for i, text, _ in rows:
        ids = tokenizer.encode_ordinary(text or "")
        want.append((i, len(ids), sha(np.array(ids, dtype="<u4").tobytes()), sha((text or "").encode())))
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("words", [0, 40])
def test_ids_do_not_depend_on_the_dictionary(spark, documents, ranks, tokenizer, words):
    docs = documents([(i, t, "s") for i, t in enumerate(TEXTS)])
    for row in token_ids.encode(docs, ranks, dictionary_words=words).collect():
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == tokenizer.encode_ordinary(TEXTS[row["doc_id"]] or "")


def test_frequent_words_stay_within_the_limit(spark):
    counts = spark.createDataFrame([(f"w{i}", 1 + i // 4) for i in range(100)], "word string, n bigint")
    kept = {r["word"] for r in token_ids.frequent_words(counts, 20).collect()}
    assert 0 < len(kept) <= 20 and "w99" in kept
    assert token_ids.frequent_words(counts, 100).count() == 100


def test_words_are_counted_in_bounded_portions():
    texts = [f"the word{i} and word{i // 2}" for i in range(5000)]
    portions = list(token_ids._counted(iter(texts), limit=100))
    assert max(map(len, portions)) < 300
    total = sum(portions, Counter())
    assert total["the"] + total[" and"] == 10_000 and total.total() == sum(
        len(regex.findall(token_ids.WORD, text)) for text in texts
    )


def test_empty_table(spark, documents, ranks):
    out = token_ids.encode(documents([]), ranks)
    assert token_ids.decode(out, ranks).count() == 0


def test_long_texts_are_split_between_words(tokenizer):
    text = "some words  and\n\nspaces   " * 90_000
    assert "".join(token_ids._chunks(text)) == text
    assert len(list(token_ids._chunks(text))) == len(token_ids._CHUNK.findall(text))


def test_batches_are_cut_by_size():
    texts = ["a" * 5, None, "b" * 30, "", "c", "d" * 4, "e" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = [p.column("text").to_pylist() for p in slices.slices([batch, batch.slice(0, 0)], "text", limit=10)]
    assert [t for part in parts for t in part] == texts and len(parts) > 2
