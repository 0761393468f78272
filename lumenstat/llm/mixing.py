"""Mix sources to target weights.

Each source gets a target number of words from its weight.  The mix is then
dealt out in blocks of equal size: the highest quotients ``target / (2 s + 1)``
win the blocks (Sainte-Laguë), first among sources, then among the shards of
each source.  A shard puts its documents in a seeded order, cuts that order
into blocks and takes as many as it has won, from a seeded start; blocks are
taken again once all of the shard has been taken.

Rules for odd rows: a null text has no words; rows without a source form a
source of their own, the last one; a document without words is never taken;
repeated rows count as often as they occur; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.graph import dense_ids
from lumenstat.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` of every source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take the weights in turn.  Together the targets make up the size of
    all sources; none exceeds ``max_repeats`` times its source, and what a
    source can't take goes to the others by weight.
    """
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    numbers = dense_ids(totals, "source", "source_no")
    known = numbers.count()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    table = cut_lineage(
        totals.join(numbers, "source", "left")
        .withColumn("source_no", F.coalesce("source_no", F.lit(known)).cast("long"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    # raise the common level until the sources below their limit take all that is left
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        row = table.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight"))),
            F.count(F.when(capped, 1)),
        ).first()
        total, held, open_weight, now_full = row[0] or 0, row[1] or 0.0, row[2], row[3]
        if now_full == full or not open_weight:
            break
        level, full = (total - held) / open_weight, now_full
    return table.select(
        "source", "source_no", "source_size", F.least("most", F.col("weight") * level).cast("double").alias("target")
    )


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """``group``, ``party`` and ``won``: the seats of each group dealt to its
    parties by the highest quotients ``votes / (2 s + 1)``.

    Rounding ``votes / divisor`` gives nearly all seats at once.  The few that
    are then missing or too many are settled by ranking the next quotients; a
    party's share of the votes bounds how many of its quotients can matter.
    """
    totals = parties.groupBy(group).agg(F.sum(votes).alias("_votes"), F.count(F.lit(1)).alias("_parties"))
    first = parties.join(totals, group).withColumn(
        "_won", F.when(F.col("_votes") > 0, F.round(F.col(votes) / F.col("_votes") * F.col(seats))).otherwise(0).cast("long")
    )
    first = cut_lineage(first)
    off = first.groupBy(group).agg((F.max(seats) - F.sum("_won")).alias("_off")).where("_off != 0")
    share = F.col(votes) / F.col("_votes")
    near = first.where(F.col("_votes") > 0).join(off, group).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.ceil(share * (F.abs("_off") + F.col("_parties"))).cast("int") + 1))
    )
    more = F.col("_off") > 0
    near = near.where(more | (F.col("_step") < F.col("_won"))).withColumn(
        "_quotient",
        F.when(more, -F.col(votes) / (2 * (F.col("_won") + F.col("_step")) + 1))
        .otherwise(F.col(votes) / (2 * (F.col("_won") - F.col("_step")) - 1)),
    )
    order = Window.partitionBy(group).orderBy("_quotient", party, "_step")
    moved = (
        near.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= F.abs("_off"))
        .groupBy(group, party)
        .agg(F.sum(F.signum("_off")).cast("long").alias("_moved"))
    )
    return first.join(moved, [group, party], "left").select(
        group, party, (F.col("_won") + F.coalesce("_moved", F.lit(0))).alias("won")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, block_words: int = 64,
        shard_words: int = 5_000_000, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document: ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``taken`` (repeats counted).

    A source's taken words differ from its target by a few blocks per shard.
    Shards hold about ``shard_words`` words, so that no task orders a whole
    source.  The same rows, weights and seed give the same mix.
    """
    sizes = cut_lineage(docs.select(
        docs["doc_id"], docs["source"],
        F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    sources = cut_lineage(source_targets(sizes, weights, max_repeats))
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    won = apportion(
        sources.withColumn("all", F.lit(0)).withColumn("seats", F.lit(round(total / block_words)).cast("long")),
        "all", "source_no", "target", "seats",
    ).select("source_no", F.col("won").alias("source_blocks"))

    shards = F.ceil(F.col("source_size") / shard_words)
    placed = (
        sizes.withColumnRenamed("source", "_s")
        .join(sources.join(won, "source_no"), F.col("_s").eqNullSafe(F.col("source")))
        .drop("_s")
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.greatest(shards, F.lit(1))))
    )
    cells = placed.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")
    )
    cells = cut_lineage(cells)
    quotas = cells.join(apportion(cells, "source_no", "shard", "shard_size", "source_blocks"), ["source_no", "shard"])
    blocks = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    quotas = quotas.select(
        "source_no", "shard", blocks.alias("blocks"), F.floor(F.col("won") / blocks).alias("rounds"),
        (F.col("won") % blocks).alias("rest"), F.pmod(F.xxhash64(F.lit(seed + 2), "source_no", "shard"), blocks).alias("start"),
    )
    before = Window.partitionBy("source_no", "shard").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum("size").over(before)
    at = placed.withColumn("to", end).withColumn("from", F.col("to") - F.col("size")).join(quotas, ["source_no", "shard"])

    def overlap(low, high):
        return F.greatest(F.least("to", high * block_words) - F.greatest("from", low * block_words), F.lit(0))

    last = F.col("start") + F.col("rest")
    part = overlap(F.col("start"), F.least(last, "blocks")) + overlap(F.lit(0), F.greatest(last - F.col("blocks"), F.lit(0)))
    taken = F.least(F.col("rounds") * F.col("size") + part, F.col("size") * max_repeats)
    return at.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **params) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their
    columns.  A document that a block border cuts counts as taken when at
    least half of it is.  Rows that share a ``doc_id`` share its count."""
    taken = mix(docs, **params).groupBy(F.col("doc_id").alias("_taken_id")).agg(
        F.sum("taken").alias("_taken"), F.sum("size").alias("_size")
    )
    copies = taken.where("_taken > 0").select("_taken_id", F.round(F.col("_taken") / F.col("_size")).cast("int").alias("_copies"))
    copies = copies.where("_copies > 0")
    each = F.explode(F.sequence(F.lit(1), copies["_copies"])).alias("copy")
    columns = [docs[c].alias(f"column_{i}") for i, c in enumerate(docs.columns)]
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_taken_id"])).select(each, *columns)
    return repeated.select(*[F.col(f"column_{i}").alias(c) for i, c in enumerate(docs.columns)])
