"""Quality scores from gradient-boosted trees over document statistics.

A pass over the texts turns each into a row of statistics: how words, lines
and characters are distributed and how much repeats.  Trees are boosted on
histograms of a bounded sample of labelled rows, then flattened into arrays,
through which numpy sends a whole batch of rows at once, level by level.

Rules for odd rows: a null text counts as empty and gets the score of an empty
text; rows without a label train nothing; with no labelled row at all, every
score is 0.5; an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.word_hash import batches, text_windows, word_hashes
from lumenstat.session import cut_lineage

FEATURES = (
    "words", "characters", "word_length", "lines", "words_per_line", "repeated_lines", "repeated_windows",
    "different_words", "upper", "digits", "stops", "commas", "marks", "symbols", "brackets", "wide", "spaces",
)

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".",
    "commas": b",",
    "marks": b"!?;:\"'-",
    "symbols": b"#*$%&|<>@^~\\/=+_`",
    "brackets": b"()[]{}",
    "wide": bytes(range(128, 256)),
    "spaces": b" \t\n\x0b\f\r",
}


def _different(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return np.bincount(owner[new], minlength=len(bounds) - 1)


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of :data:`FEATURES` per text."""
    texts = [t or "" for t in texts]
    words, begin = word_hashes(texts)
    windows, window_begin = text_windows(texts, 5)
    n = np.diff(begin).astype(np.float64)
    some = np.maximum(n, 1)
    coded = [t.encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    starts = np.cumsum([0] + [len(c) for c in coded[:-1]])
    data = np.frombuffer(b"".join(coded), dtype=np.uint8)
    size = np.array([len(c) for c in coded], dtype=np.float64)
    share = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=np.int64)
        table[list(members)] = 1
        share[name] = np.add.reduceat(table[data], starts) / size
    lines = [[x for x in t.split("\n") if x and not x.isspace()] for t in texts]
    n_lines = np.array([len(x) for x in lines], dtype=np.float64)
    own_lines = np.array([len(set(x)) for x in lines], dtype=np.float64)
    n_windows = np.maximum(np.diff(window_begin), 1)
    columns = {
        "words": np.log1p(n), "characters": np.log1p(size), "word_length": size * (1 - share["spaces"]) / some,
        "lines": np.log1p(n_lines), "words_per_line": n / np.maximum(n_lines, 1),
        "repeated_lines": 1 - own_lines / np.maximum(n_lines, 1),
        "repeated_windows": 1 - _different(windows, window_begin) / n_windows,
        "different_words": _different(words, begin) / some, **share,
    }
    return np.stack([columns[f] for f in FEATURES], axis=1).astype(np.float32)


@dataclass
class Trees:
    """Complete trees of equal depth, flattened: node i has the children
    2 i + 1 and 2 i + 2, and a row goes to the second if its feature exceeds
    the threshold."""

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node
    leaf: np.ndarray  # tree, leaf
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1.0 / (1.0 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
          ridge: float = 2.0) -> Trees:
    """Fit trees to 0/1 labels by Newton steps on feature histograms."""
    inner, n_features = (1 << depth) - 1, rows.shape[1]
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf, dtype=np.float32)
    leaf = np.zeros((trees, inner + 1))
    if not len(rows) or labels.min() == labels.max():
        base = 0.0 if not len(rows) else (4.0 if labels[0] else -4.0)
        return Trees(feature, threshold, leaf, base)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(n_features)], axis=1)
    mean = labels.mean()
    base = float(np.log(mean / (1 - mean)))
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            local = node - first
            gains = np.zeros((n_features, width, bins))
            for f in range(n_features):
                key = local * bins + binned[:, f]
                g = np.bincount(key, slope, width * bins).reshape(width, bins)
                h = np.bincount(key, curve, width * bins).reshape(width, bins)
                left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gains[f] = (
                    left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
                )
            gains[:, :, -1] = 0.0
            best = gains.transpose(1, 0, 2).reshape(width, -1)
            pick = best.argmax(axis=1)
            for i in np.flatnonzero(best.max(axis=1) > 1e-6):
                feature[t, first + i], cut = divmod(int(pick[i]), bins)
                threshold[t, first + i] = cuts[cut, feature[t, first + i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        ends = node - inner
        leaf[t] = rate * np.bincount(ends, slope, inner + 1) / (np.bincount(ends, curve, inner + 1) + ridge)
        total += leaf[t][ends]
    return Trees(feature, threshold, leaf, base)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the statistics of the whole text."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"]
            for a, b in batches(texts):
                yield pd.DataFrame({"doc_id": ids.iloc[a:b].to_numpy(), "stats": list(statistics(texts[a:b]))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(measure, f"doc_id {id_type}, stats array<float>")


def train(stats: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Fit the trees to ``labels`` (``doc_id``, ``label`` 0 or 1).  At most
    ``sample_rows`` labelled documents, the first in hash order, are used."""
    sample = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    found = stats.join(sample, "doc_id").select("doc_id", "stats", "label").orderBy("doc_id", "label").collect()
    rows = np.array([r["stats"] for r in found], dtype=np.float32).reshape(-1, len(FEATURES))
    return boost(rows, np.array([r["label"] for r in found], dtype=np.float64))


def score(stats: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood of label 1."""

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.array(frame["stats"].tolist(), dtype=np.float32).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(rows)})

    id_type = stats.schema["doc_id"].dataType.simpleString()
    return stats.mapInPandas(apply, f"doc_id {id_type}, score double")


def score_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Train on the labelled documents and score all of them."""
    stats = cut_lineage(document_statistics(docs))
    return score(stats, train(stats, labels, sample_rows))
