"""64-bit hashes of the words and word windows of many texts at once.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return.  Texts are hashed as UTF-8 bytes with numpy, a block of
bytes at a time, so memory stays bounded by the block (or by the longest word)
and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, size=256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64 finalizer)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n positions."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one block, which neither
    starts nor ends inside a word."""
    word = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    up, down = _power_tables(max(len(data), BLOCK_BYTES))
    sums = np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * down[starts]), starts


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text i have the hashes
    ``hashes[bounds[i]:bounds[i + 1]]``, in text order.  Null counts as empty."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    begins = np.cumsum([0] + [len(c) + 1 for c in coded])
    data = np.frombuffer(b"\n".join(coded) + b"\n", dtype=np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end - 1]]:
            gap = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + BLOCK_BYTES, len(data))
        h, s = _hash_block(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(coded) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order.  A text of
    fewer words, but at least one, has one window: all of it."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    h = np.full(n - size + 1, np.uint64(size), dtype=np.uint64)
    for i in range(size):
        h = (h ^ words[i : i + len(h)]) * _GOLDEN
        h ^= h >> np.uint64(29)
    return mix(h)


def text_windows(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)`` of the windows of every text, as
    :func:`window_hashes` gives them for one."""
    words, begin = word_hashes(texts)
    n = np.diff(begin)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if len(words) < size:
        found = [window_hashes(words[a:b], size) for a, b in zip(begin[:-1], begin[1:], strict=True)]
        return np.concatenate([np.empty(0, dtype=np.uint64), *found]), bounds
    flat = window_hashes(words, size)
    at = np.arange(bounds[-1]) + np.repeat(begin[:-1] - bounds[:-1], counts)
    out = flat[np.minimum(at, len(flat) - 1)]
    for i in np.flatnonzero((n > 0) & (n < size)):
        out[bounds[i]] = window_hashes(words[begin[i] : begin[i + 1]], size)[0]
    return out, bounds


def batches(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(from, to)`` of texts that hold about ``limit`` characters
    together; a longer text gets a range of its own."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > begin and held + n > limit:
            yield begin, i
            begin, held = i, 0
        held += n
    if begin < len(texts):
        yield begin, len(texts)
