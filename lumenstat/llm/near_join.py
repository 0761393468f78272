"""Join documents whose sets of word windows overlap: Jaccard similarity of at
least 0.8 over windows of five words.

Candidates come from a forest of prefix tries.  Each trie orders the texts by
a label of MinHash values; texts that share a prefix of the label meet.  The
prefix is shortened from the full label until a pair at the threshold meets in
some trie with the target recall.  Texts that meet are then compared exactly,
on their whole window sets.

Copies (equal word sequences) are one text here, so a passage pasted a million
times costs one comparison.  A prefix shared by many different texts is cut
into blocks, and every pair of blocks is a task of its own; tasks return
counts and a spanning forest, never the pairs.  A pair that meets in several
tries is counted in the first.

Rules for odd rows: a text of one to four words has one window, all of it; a
null text or one without words is similar to nothing and forms a class of its
own; rows that repeat a ``doc_id`` are one document; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.word_hash import batches, mix, text_windows
from lumenstat.operators.graph import connected_components
from lumenstat.session import cut_lineage

TRIES = 16
LABEL_LENGTH = 8
BLOCK_ROWS = 256
_COLUMNS_AT_ONCE = 8192


def prefix_length(threshold: float, recall: float, tries: int = TRIES, label: int = LABEL_LENGTH) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` shares
    one in at least one of ``tries`` tries with probability ``recall``."""
    for length in range(label, 0, -1):
        if 1.0 - (1.0 - threshold**length) ** tries >= recall:
            return length
    raise ValueError(f"{tries} tries can't reach a recall of {recall} at similarity {threshold}")


def _labels(texts: list[str | None], size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(has words, identity, prefixes)`` of every text: a 128-bit hash of its
    word sequence and the hash of its label prefix in every trie."""
    windows, bounds = text_windows(texts, size)
    filled = np.diff(bounds) > 0
    starts = bounds[:-1][filled]
    if not len(starts):
        return filled, np.empty((0, 2), dtype=np.int64), np.empty((0, TRIES), dtype=np.int64)
    place = (np.arange(len(windows)) - np.repeat(starts, np.diff(bounds)[filled])).astype(np.uint64)
    identity = np.stack([
        np.add.reduceat(mix(windows + place), starts), np.bitwise_xor.reduceat(mix(windows ^ ~place), starts)
    ], axis=1)
    factors = np.random.default_rng(5).integers(1, 1 << 63, size=(TRIES, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    prefixes = np.zeros((len(starts), TRIES), dtype=np.uint64)
    for t in range(TRIES):
        for factor in factors[t]:
            prefixes[:, t] = mix(prefixes[:, t] + np.minimum.reduceat(windows * factor, starts))
    return filled, identity.view(np.int64), prefixes.view(np.int64)


def _label_rows(docs: DataFrame, size: int, length: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text as it is), ``code`` (identity
    of the word sequence; null without words) and ``prefixes``."""

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in batches(texts):
                filled, identity, prefixes = _labels(texts[a:b], size, length)
                given = {c: frame[c].iloc[a:b].to_numpy() for c in ("doc_id", "text_key")}
                out = pd.DataFrame({**given, "code": None, "prefixes": None}, dtype="object")
                at = np.flatnonzero(filled)
                codes, keys = np.empty(b - a, dtype="object"), np.empty(b - a, dtype="object")
                for i, pair, row in zip(at, identity, prefixes, strict=True):
                    codes[i], keys[i] = pair.tobytes(), row
                out["code"], out["prefixes"] = codes, keys
                yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        label, f"doc_id {id_type}, text_key bigint, code binary, prefixes array<bigint>"
    )


def _window_sets(texts: DataFrame, size: int) -> DataFrame:
    """``code`` and ``windows``, the sorted set of window hashes, of each text."""

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, codes = frame["text"].tolist(), frame["code"].tolist()
            for a, b in batches(found):
                windows, bounds = text_windows(found[a:b], size)
                yield pd.DataFrame({
                    "code": codes[a:b],
                    "windows": [np.unique(windows[bounds[i] : bounds[i + 1]]).tobytes() for i in range(b - a)],
                })

    return texts.mapInPandas(collect, "code binary, windows binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted sets, a slice of the
    common values at a time."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(np.append(begins, len(values)))
    shared = counts > 1
    inside = np.repeat(shared, counts)
    column, owner = np.repeat(np.cumsum(shared) - 1, counts)[inside], owner[inside]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + _COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), int(column[b - 1]) - low + 1), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1.0
        common += held @ held.T
    return common


def _compare(rows: list[tuple], threshold: float) -> list[tuple]:
    """``(code, links, root)`` of the texts of one group that have links in it.
    A row has the trie, its block, the prefixes, the code and the windows."""
    rows = list({r[3]: r for r in rows}.values())
    trie, crossing = rows[0][0], len({r[1] for r in rows}) > 1
    sets = [np.frombuffer(r[4], dtype=np.uint64) for r in rows]
    sizes, common = np.array([len(s) for s in sets]), overlaps(sets)
    near = np.triu(common / (sizes[:, None] + sizes[None, :] - common) >= threshold, 1)
    if crossing:
        block = np.array([r[1] for r in rows])
        near &= block[:, None] != block[None, :]
    left, right = np.nonzero(near)
    prefixes = np.array([r[2][:trie] for r in rows])
    first = ~(prefixes[left] == prefixes[right]).any(axis=1)
    left, right = left[first], right[first]
    links = np.bincount(left, minlength=len(rows)) + np.bincount(right, minlength=len(rows))
    root = list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(left.tolist(), right.tolist(), strict=True):
        a, b = top(i), top(j)
        if a != b:
            root[max(a, b)] = min(a, b)
    return [(rows[i][3], int(links[i]), rows[top(i)][3]) for i in np.flatnonzero(links)]


def _by_slot(rows: DataFrame, handle: Callable[[list[tuple]], list[tuple]], schema: str) -> DataFrame:
    """Bring the rows of each slot together and give them to ``handle``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slot, held, found = None, [], []
        for frame in frames:
            for key, *row in frame.itertuples(index=False, name=None):
                if key != slot:
                    if len(held) > 1:
                        found += handle(held)
                    slot, held = key, []
                held.append((*row, key))
            yield pd.DataFrame(found, columns=names)
            found = []
        if len(held) > 1:
            yield pd.DataFrame(handle(held), columns=names)

    return rows.repartition("slot").sortWithinPartitions("slot").mapInPandas(walk, schema)


def _first_meetings(rows: list[tuple]) -> list[tuple]:
    """``(slot, trie, block, code)`` of the texts that meet another one here
    and in no earlier trie."""
    trie = rows[0][0]
    prefixes = np.array([r[2] for r in rows])
    new = np.ones((len(rows), len(rows)), dtype=bool)
    for t in range(trie):
        new &= prefixes[:, None, t] != prefixes[None, :, t]
    np.fill_diagonal(new, False)
    return [(rows[i][4], trie, rows[i][1], rows[i][3]) for i in np.flatnonzero(new.any(axis=1))]


def near_classes(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``; ``class_id``, the smallest ``doc_id``
    that links of similar texts lead to; ``text_id``, the smallest ``doc_id``
    with the same word sequence; and ``n_links``, how many different texts are
    similar to this one."""
    return _classes(docs, words, threshold, recall).drop("text_key", "names_class")


def _classes(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The columns of :func:`near_classes`; ``text_key``, a hash of the text; and
    ``names_class``, whether id and text are those that stand for the class."""
    length = prefix_length(threshold, recall)
    labelled = cut_lineage(_label_rows(docs, words, length))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key"))
    texts = cut_lineage(
        labelled.where("code is not null").groupBy("code", "prefixes").agg(first.alias("first"))
        .select("code", "prefixes", F.col("first.doc_id").alias("text_id"), "first.text_key")
    )

    # a trie and a prefix make a slot; slots of one text need no comparison
    slots = texts.select("code", F.posexplode("prefixes").alias("trie", "prefix"))
    crowded = slots.groupBy("trie", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    members = cut_lineage(
        slots.join(crowded, ["trie", "prefix"])
        .withColumn("block", F.pmod(F.xxhash64("code"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(F.xxhash64("trie", "prefix", F.least("block", "other"), F.greatest("block", "other")).alias("slot"),
                "trie", "block", "code")
    )
    labelled_members = members.join(texts, "code").select("slot", "trie", "block", "prefixes", "code")
    members = cut_lineage(_by_slot(labelled_members, _first_meetings, "slot bigint, trie int, block int, code binary"))
    wanted = cut_lineage(texts.join(members.select("code").distinct(), "code", "left_semi"))
    # by id and text, since different texts may share an id or have none
    same = docs["doc_id"].eqNullSafe(wanted["text_id"]) & (F.xxhash64(docs["text"]) == wanted["text_key"])
    sources = docs.select("doc_id", "text").join(wanted, same).select("code", "text")
    sets = _window_sets(sources, words).groupBy("code").agg(F.first("windows").alias("windows"))
    groups = members.join(wanted.join(sets, "code"), "code").select(
        "slot", "trie", "block", "prefixes", "code", "windows"
    )
    links = cut_lineage(
        _by_slot(groups, lambda rows: _compare(rows, threshold), "code binary, links bigint, root binary")
    )

    roots = connected_components(
        texts.select(F.col("code").alias("id")), links.select(F.col("code").alias("src"), F.col("root").alias("dst"))
    ).select(F.col("id").alias("code"), "component")
    named = texts.select("code", "text_id", F.col("text_key").alias("first_key")).join(roots, "code")
    least = F.min(F.struct(F.col("text_id").isNull().alias("missing"), "text_id", "first_key")).alias("least")
    classes = named.groupBy("component").agg(least).select(
        "component", F.col("least.text_id").alias("class_id"), F.col("least.first_key").alias("class_key")
    )
    counts = links.groupBy("code").agg(F.sum("links").alias("n_links"))
    described = named.join(classes, "component").join(counts, "code", "left")
    names_class = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))
    return labelled.select("doc_id", "text_key", "code").join(described, "code", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key",
        (F.col("code").isNull() | names_class).alias("names_class"),  # a text without words is alone
    )


def without_near_copies(docs: DataFrame, **params) -> DataFrame:
    """The rows of ``docs`` whose document gives its class the name: one
    document of every group of similar ones, and all others.  Rows are told
    apart by id and text, so different texts may share an id or have none."""
    dropped = _classes(docs, **params).where("not names_class").select(
        F.col("doc_id").alias("_dropped"), F.col("text_key").alias("_dropped_key")
    ).distinct()
    same = docs["doc_id"].eqNullSafe(dropped["_dropped"]) & (F.xxhash64(docs["text"]) == dropped["_dropped_key"])
    return docs.join(dropped, same, "left_anti")
