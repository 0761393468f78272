"""Apportionment against a heap, and the mix against its targets."""

import heapq
import random

import pytest

from lumenstat.llm import mixing


def highest_quotients(votes, seats):
    won = dict.fromkeys(votes, 0)
    heap = [(-v, k) for k, v in votes.items() if v > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, k = heapq.heappop(heap)
        won[k] += 1
        heapq.heappush(heap, (-votes[k] / (2 * won[k] + 1), k))
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    groups = {g: ({p: rng.random() ** 4 * 1000 for p in range(rng.randint(1, 12))}, rng.randint(0, 60)) for g in range(25)}
    groups[99] = ({0: 0.0, 1: 0.0}, 5)
    rows = [(g, p, v, seats) for g, (votes, seats) in groups.items() for p, v in votes.items()]
    parties = spark.createDataFrame(rows, "g long, p long, votes double, seats long")
    got = {(r["g"], r["p"]): r["won"] for r in mixing.apportion(parties, "g", "p", "votes", "seats").collect()}
    assert got == {(g, p): n for g, (votes, seats) in groups.items() for p, n in highest_quotients(votes, seats).items()}


def test_sources_meet_their_targets(documents):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 400)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(300)]
    rows += [(900, None, "a"), (901, "w " * 9000, "c"), (902, "x", "tiny")]
    docs = documents(rows, {"size": "s", "target": 1, "order": 0})
    got = mixing.mix(docs, block_words=16, shard_words=5_000).collect()
    source = {i: s for i, _, s in rows}
    taken, total = {}, sum(r["size"] for r in got)
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
    targets = {source[r["doc_id"]]: r["target"] for r in got}
    sizes = {source[r["doc_id"]]: r["source_size"] for r in got}
    assert len(got) == len(rows) and sum(targets.values()) == pytest.approx(total)
    for s, target in targets.items():
        assert target <= 3 * sizes[s] + 1e-6
        assert abs(taken[s] - target) <= 2 * 16 * (2 + sizes[s] / 5_000)  # two blocks a shard
    again = mixing.mix(docs, block_words=16, shard_words=5_000).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_documents_repeat_as_often_as_taken(documents):
    docs = documents([(i, "one two three", "a" if i < 90 else "b") for i in range(100)])
    kept = mixing.mixed_documents(docs, weights=(1, 9), block_words=1)
    assert kept.columns == docs.columns
    counts = {}
    for r in kept.collect():
        counts[r["source"]] = counts.get(r["source"], 0) + 1
    assert counts["b"] == 30 and abs(counts["a"] - 70) <= 1


def test_no_rows(documents):
    assert mixing.mix(documents([])).count() == 0
    assert mixing.mix(documents([(1, None, None), (2, "", "a")])).select("taken").distinct().collect()[0][0] == 0
