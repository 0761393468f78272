"""Quality rules as a ledger of bits.

Every rule is evaluated once per text.  The ledger keeps the measurements and
one bit per rule that failed.  A policy is a set of rules under a version; it
is applied to the ledger by a bitwise AND, so a new policy, or the question
what a rule alone removes, never reads the texts again.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return.

Rules for odd rows: a null text has no words, lines or symbols and fails
``few_words``; rows that repeat a ``doc_id`` are measured each; an empty table
gives an empty ledger; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Name and condition of each rule, by bit.  New rules go to the end, so that
#: the bits of an old ledger keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}

#: Rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with
    a word), ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words``
    (in windows of five words that the text has twice or more)."""
    text = F.coalesce(docs["text"], F.lit(""))
    split = docs.select(docs["doc_id"], text.alias("text")).select(
        "doc_id", "text",
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
    )
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        _length_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _length_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes("words").alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated_words("windows")).drop("windows")


def _window_hashes(words: str) -> Column:
    last = F.size(words) - (WINDOW - 1)
    return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    )


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur more than once.  Only texts with
    such a window sort theirs; equal ones are then neighbours."""
    n = F.size(windows)
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(pairs: Column) -> Column:
        near = F.filter(pairs, lambda x, j: (x["h"] == F.get(pairs, j - 1)["h"]) | (x["h"] == F.get(pairs, j + 1)["h"]))
        return F.sort_array(F.transform(near, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def once(value: Column, use) -> Column:
        # binds value to a name, so that it is computed a single time
        return F.get(F.transform(F.array(value), use), F.lit(0))

    return F.when(F.size(F.array_distinct(windows)) == n, F.lit(0).cast("long")).otherwise(
        once(placed, lambda pairs: once(again(pairs), covered))
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document with ``failed``, one bit per rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def breaks(policy: str) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: ``n_failed`` documents fail it, and ``n_only``
    would stay if the policy dropped it.  One pass over the ledger."""
    wanted = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = entries.groupBy(wanted.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]]))
    return patterns.select("failed", "n", rule.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``."""
    return ledger(docs).withColumns({"base_failed": breaks("base"), "kept": ~breaks("base") & ~breaks(policy)})
