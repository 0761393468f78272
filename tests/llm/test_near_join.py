"""The near-duplicate join against all pairs in plain Python."""

import random

from lumenstat.llm import near_join
from tests.llm.conftest import words


def windows(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    texts = {}
    for i, t, _ in rows:
        texts.setdefault(tuple((t or "").split()), []).append(i)
    names = [k for k in texts if k]
    sets = {k: windows(" ".join(k)) for k in names}
    links, root = dict.fromkeys(names, 0), {k: k for k in names}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for x, a in enumerate(names):
        for b in names[x + 1 :]:
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                links[a] += 1
                links[b] += 1
                root[top(a)] = top(b)
    classes = {}
    for k in names:
        classes.setdefault(top(k), []).extend(texts[k])
    out = {i: (min(classes[top(k)]), min(texts[k]), links[k]) for k in names for i in texts[k]}
    return out | {i: (i, i, 0) for i in texts.get((), [])}


def test_all_links_are_found(documents, monkeypatch):
    monkeypatch.setattr(near_join, "BLOCK_ROWS", 8)  # so that the large group spans several blocks
    rng = random.Random(7)
    rows, base = [], words(rng, 120)
    for i in range(60):  # a large group around one text, at every similarity
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy), "hot"))
    for i in range(100, 160):
        rows.append((i, " ".join(words(rng, rng.randint(1, 60))), "other"))
    rows += [(200, None, "x"), (201, "", "x"), (202, "a b c", "x"), (203, "a  b\nc", "x"), (204, " ".join(base * 40), "long")]
    got = near_join.near_classes(documents(rows, {"code": 1, "slot": "s"})).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute_force(rows)


def test_texts_that_share_an_id_or_have_none_are_told_apart(documents):
    rng = random.Random(3)
    rows = []
    for i in range(24):  # pairs of similar texts
        base = words(rng, 100)
        rows += [(None if i % 2 else 1, " ".join(w), "s") for w in (base, base[:-1], base)]
    got = near_join.near_classes(documents(rows)).collect()
    assert len(got) == len(rows) and all(r["n_links"] == 1 for r in got)


def test_one_of_each_group_stays(documents):
    rng = random.Random(2)
    base = words(rng, 100)
    rows = [(5, " ".join(base), "a"), (3, " ".join(base[:-1]), "a"), (9, " ".join(words(rng, 80)), "b"), (10, None, "b")]
    kept = near_join.without_near_copies(documents(rows, {"_dropped": 1}))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9, 10]
    assert near_join.near_classes(documents([])).count() == 0


def test_dropping_copies_spares_other_texts_with_their_id(documents):
    rng = random.Random(8)
    base, lonely = words(rng, 100), " ".join(words(rng, 80))
    copies = [" ".join(base[i:]) for i in range(4)]
    rows = [(5, copies[0], "a"), (3, copies[1], "a"), (3, copies[2], "a"), (None, copies[3], "a"), (5, lonely, "b"), (None, lonely[:-200], "b")]
    kept = [(r["doc_id"], r["text"]) for r in near_join.without_near_copies(documents(rows)).collect()]
    assert len(kept) == 3 and {(5, lonely), (None, lonely[:-200])} < set(kept)
    assert [i for i, text in kept if text in copies] == [3]


def test_prefixes_are_shortened_to_the_recall():
    assert near_join.prefix_length(0.8, 0.5) > near_join.prefix_length(0.8, 0.999) >= 3
