"""Exact deduplication with an extendible-hash index kept on shared files.

A document's key is the 64-bit hash of its text.  Owner tasks gather equal
keys; texts that merely collide form a chain under their key, told apart by
comparing their bytes.  Copies are combined before the shuffle, so a text that
fills a third of the table reaches its owner as one row per input task.

The index has one entry per distinct text and lies in buckets, ranges of the
key's leading bits.  Its directory starts with one bucket and doubles wherever
a bucket is overfull.  Bucket files are sorted by key, so a later batch can be
looked up against them without reading the earlier texts again.

Rules for odd rows: a null text counts as empty, and all empty texts are
copies of each other; of equal texts the row with the largest ``doc_id`` stays
(a null id is the smallest); an empty table gives an empty result; further
columns, whatever their names, are ignored by the index and kept by
:func:`distinct_documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.session import cut_lineage, ensure_checkpoint_dir

#: The directory never has more cells than this power of two.
DIRECTORY_BITS = 16


def _text(df: DataFrame) -> Column:
    return F.coalesce(df["text"], F.lit(""))


def text_chains(docs: DataFrame) -> DataFrame:
    """One entry per distinct text: ``key``, ``text_sha256``, ``keep_id`` (the
    largest ``doc_id``) and ``group_size``."""
    rows = docs.select(F.xxhash64(_text(docs)).alias("key"), _text(docs).alias("text"), docs["doc_id"])
    return (
        rows.groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def _cell(key: str = "key") -> Column:
    """The directory cell of a key: its leading bits."""
    return F.shiftrightunsigned(F.col(key), 64 - DIRECTORY_BITS).cast("int")


def grow_directory(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """``(first cell, depth)`` of every bucket, in key order.

    ``counts`` holds the entries per cell.  A bucket of depth d owns all cells
    that share d leading bits; it splits while it holds more than ``capacity``
    entries and has more than one cell.
    """
    buckets, open_ranges = [], [(0, 0, sorted(counts.items()))]
    while open_ranges:
        first, depth, held = open_ranges.pop()
        if depth == DIRECTORY_BITS or sum(n for _, n in held) <= capacity:
            buckets.append((first, depth))
            continue
        middle = first + (1 << (DIRECTORY_BITS - depth - 1))
        open_ranges.append((middle, depth + 1, [x for x in held if x[0] >= middle]))
        open_ranges.append((first, depth + 1, [x for x in held if x[0] < middle]))
    return buckets


def build_index(docs: DataFrame, path: str, capacity: int = 1_000_000) -> None:
    """Write the index of ``docs`` to the new folder ``path``.

    Each bucket holds up to ``capacity`` distinct texts.  The histogram that
    shapes the directory has at most ``2 ** DIRECTORY_BITS`` rows, whatever
    the size of the corpus.
    """
    spark = docs.sparkSession
    entries = cut_lineage(text_chains(docs))
    counts = {r["cell"]: r["n"] for r in entries.groupBy(_cell().alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = grow_directory(counts, capacity)
    directory = spark.createDataFrame(
        [(cell, first) for first, depth in buckets for cell in range(first, first + (1 << (DIRECTORY_BITS - depth)))
         if cell in counts],
        "cell int, bucket int",
    )
    (
        entries.withColumn("cell", _cell())
        .join(F.broadcast(directory), "cell")  # at most 2 ** DIRECTORY_BITS rows
        .drop("cell")
        .repartitionByRange(max(1, len(buckets)), "bucket", "key")
        .sortWithinPartitions("bucket", "key")
        .write.parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def look_up(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its entry of the index: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Only ids and
    digests are shuffled."""
    probes = docs.select(
        docs["doc_id"], F.xxhash64(_text(docs)).alias("key"), F.sha2(_text(docs), 256).alias("text_sha256")
    )
    return probes.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _index_in_checkpoint_folder(docs: DataFrame, capacity: int) -> DataFrame:
    path = f"{ensure_checkpoint_dir(docs.sparkSession)}/text-index-{uuid.uuid4().hex}"
    build_index(docs, path, capacity)
    return read_index(docs.sparkSession, path)


def mark_duplicates(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """Index ``docs`` in the shared checkpoint folder and look every row up."""
    return look_up(docs, _index_in_checkpoint_folder(docs, capacity))


def distinct_documents(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their
    columns.  ``docs`` is indexed in the shared checkpoint folder, and every row
    is looked up by its text and id, so copies spread over the tasks by their
    ids.  Of rows that repeat both, one stays."""
    entry = ["key", "text_sha256", "id"]
    index = _index_in_checkpoint_folder(docs, capacity)
    owners = index.select("key", "text_sha256", F.struct(F.col("keep_id").alias("id")).alias("id"))  # in a struct, null equals null
    probes = docs.select(
        F.xxhash64(_text(docs)).alias("key"), F.sha2(_text(docs), 256).alias("text_sha256"),
        F.struct(docs["doc_id"].alias("id")).alias("id"), F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row"),
    )
    kept = probes.join(owners, entry).dropDuplicates(entry)
    return kept.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])
