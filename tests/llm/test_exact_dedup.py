"""Exact deduplication against grouping in plain Python."""

import hashlib

from lumenstat.llm import exact_dedup

ROWS = [(1, "a b", "x"), (2, "a b", "y"), (3, None, "x"), (4, "", None), (5, "a b ", "x"), (6, "é" * 50_000, "x"), (7, "a b", "x")]


def test_largest_id_of_equal_texts_stays(documents):
    got = {r["doc_id"]: r for r in exact_dedup.mark_duplicates(documents(ROWS, {"key": 1, "keep_id": "k"})).collect()}
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(text or "", []).append(i)
    for i, text, _ in ROWS:
        same = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i])[1:] == (max(same), len(same), i == max(same), digest)


def test_surviving_rows_keep_their_columns(documents):
    docs = documents(ROWS + [(7, "a b", "x")], {"row": 5, "rank": "r"})
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"], r["source"]) for r in kept.collect()) == [
        (4, "", None), (5, "a b ", "x"), (6, "é" * 50_000, "x"), (7, "a b", "x")
    ]


def test_no_rows(documents):
    assert exact_dedup.mark_duplicates(documents([])).count() == 0
    assert exact_dedup.distinct_documents(documents([])).count() == 0


def test_directory_splits_overfull_buckets_only():
    low = {cell: 10 for cell in range(8)}
    buckets = exact_dedup.grow_directory(low | {60_000: 10}, 40)
    held = [sum(n for c, n in (low | {60_000: 10}).items() if first <= c < first + (1 << (16 - depth))) for first, depth in buckets]
    assert sum(held) == 90 and max(held) <= 40
    assert sum(1 << (16 - depth) for _, depth in buckets) == 1 << 16
    assert exact_dedup.grow_directory({5: 1_000}, 10)[-1] == (1 << 15, 1)  # one full cell can't be split


def test_later_batch_is_looked_up_in_the_files(documents, spark, tmp_path):
    exact_dedup.build_index(documents(ROWS), str(tmp_path / "index"), capacity=2)
    index = exact_dedup.read_index(spark, str(tmp_path / "index"))
    assert {(r["doc_id"], r["keep_id"]) for r in exact_dedup.look_up(documents([(90, "a b", "n"), (91, "new", "n")]), index).collect()} == {(90, 7)}


def test_surviving_rows_are_found_through_the_index(documents, monkeypatch):
    built, build = [], exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda *args: built.append(args[1]) or build(*args))
    docs = documents([(None, "a", "x"), (None, "a", "x"), (1, "b", "x"), (None, "b", "y")])
    kept = exact_dedup.distinct_documents(docs)
    assert len(built) == 1
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [("a", None), ("b", 1)]
