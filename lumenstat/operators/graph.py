"""Graph algorithms on DataFrames of vertices ``(id)`` and undirected edges
``(src, dst)``.

Every algorithm is a loop of joins and aggregations; the only values brought
to the driver are loop counters and convergence flags.  Each round's state is
checkpointed into the session's checkpoint folder, so lineage stays short
and a lost executor recomputes one round at most.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.session import cut_lineage


def pair_edges(members: DataFrame, basket: str, item: str, by: Sequence[str] = (), block: int = 1000) -> DataFrame:
    """Undirected co-occurrence edges: one row per unordered pair of distinct
    items sharing at least one basket, ``src < dst``, with ``weight`` = number
    of baskets holding both.  ``by`` names columns that separate independent
    graphs (kept in the output); baskets are matched within them.

    The number of pairs grows with the square of a basket, so each basket is
    cut into blocks of about ``block`` items and every block is joined with
    every other under a key of its own: the pairs of a large basket come from
    many tasks.  Counting is a partial aggregation.
    """
    by = list(by)
    m = members.select(*by, F.col(basket).alias("_b"), F.col(item).alias("_i")).where(
        F.col("_b").isNotNull() & F.col("_i").isNotNull()
    ).distinct()
    blocks = m.groupBy(*by, "_b").agg((F.floor(F.count(F.lit(1)) / block) + 1).cast("int").alias("_n"))
    m = m.join(blocks, [*by, "_b"]).withColumn("_own", F.pmod(F.xxhash64("_i"), "_n").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    a = m.select(*by, "_b", F.col("_own").alias("_left"), other.alias("_right"), F.col("_i").alias("src"))
    b = m.select(*by, "_b", other.alias("_left"), F.col("_own").alias("_right"), F.col("_i").alias("dst"))
    return (
        a.join(b, [*by, "_b", "_left", "_right"])
        .where(F.col("src") < F.col("dst"))
        .groupBy(*by, "src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def vertex_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(id, degree) for every vertex with at least one edge; edges are stored
    once per unordered pair, so each counts once at each end."""
    by = list(by)
    ends = edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy(*by, "id").agg(F.count(F.lit(1)).alias("degree"))


def degree_histogram(degrees: DataFrame, width: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts of degrees in bins ``[width*i, width*(i+1))`` from bin 0 to the
    bin of the largest degree, empty bins included."""
    by = list(by)
    binned = degrees.withColumn("bin", F.floor(F.col("degree") / width).cast("int"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    top = binned.groupBy(*by).agg(F.max("bin").alias("_max")) if by else binned.agg(F.max("bin").alias("_max"))
    axis = top.select(*by, F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("bin"))
    return axis.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("bin") * width).cast("long").alias("lo"),
        ((F.col("bin") + 1) * width).cast("long").alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def connected_components(vertices: DataFrame, edges: DataFrame, hub_edges: int = 1_000_000) -> DataFrame:
    """(id, component): the smallest id reachable from each vertex.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) contract every component into
    a star around its smallest vertex in O(log^2 n) rounds, not one round per
    hop.  The loop stops when the edge set is a union of stars pointing at
    their roots, which is an exact test.  No task gets more than about
    ``hub_edges`` edges of one vertex, or a thousandth of all edges.
    """
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b"))
    e = cut_lineage(e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_star_forest(e):
        n = e.count()
        hub = None if n <= hub_edges else max(n // 1000, hub_edges)
        e = cut_lineage(_small_star(_large_star(e, hub), hub))
    roots = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (
        vertices.select("id")
        .distinct()
        .join(roots, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def _with_smallest(e: DataFrame, hub: int | None) -> DataFrame:
    """Each edge with ``_m``, the smallest ``b`` of its ``a``.  Vertices with
    more than ``hub`` edges, of which there are a few thousand at most, learn
    theirs by a broadcast, so that their edges stay where they are."""
    smallest = e.groupBy("a").agg(F.min("b").alias("_m"), F.count(F.lit(1)).alias("_n"))
    if hub is None:
        return e.join(smallest.drop("_n"), "a")
    hubs = F.broadcast(smallest.where(F.col("_n") > hub).drop("_n"))
    others = e.join(hubs.select("a"), "a", "left_anti").join(smallest.where(F.col("_n") <= hub).drop("_n"), "a")
    return e.join(hubs, "a").unionByName(others)


def _is_star_forest(e: DataFrame) -> bool:
    """Every vertex has at most one root and no root has an edge of its own
    to a smaller vertex.  Edges always point from the larger vertex to the
    smaller one (every step below keeps ``a > b``)."""
    centers = e.select(F.col("b").alias("a")).distinct()
    chained = e.select("a").join(centers, "a", "left_semi")
    shared = e.groupBy("a").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("a")
    return chained.unionByName(shared).isEmpty()


def _large_star(e: DataFrame, hub: int | None) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's
    closed neighbourhood.  ``e`` is distinct with ``a > b``, so it and its
    mirror are disjoint and their union needs no deduplication."""
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        _with_smallest(sym, hub)
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least(F.col("a"), F.col("_m")).alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame, hub: int | None) -> DataFrame:
    """Connect u and each of its smaller neighbours to the smallest of them."""
    ends = F.explode(F.array("a", "b")).alias("a")  # the vertex itself and its neighbour
    return _with_smallest(e, hub).select(ends, F.col("_m").alias("b")).where(F.col("a") != F.col("b")).distinct()


def pagerank(vertices: DataFrame, edges: DataFrame, weight: str | None = None, reset: float = 0.15,
             tol: float = 0.01) -> DataFrame:
    """(id, pagerank): fixed point of ``r(v) = reset + (1 - reset) * sum over
    neighbours u of r(u) * w(u, v) / W(u)`` on an undirected graph (each edge
    used in both directions, ``W(u)`` the total weight at u; weight 1 when
    ``weight`` is None).  Ranks sum to the vertex count, not to 1; an isolated
    vertex keeps ``reset``.

    Each round shrinks the distance to the fixed point by ``1 - reset``, so the
    loop ends once no rank moves by more than ``tol * reset`` of itself: what
    all later rounds could still add is then below ``tol`` of the rank.
    """
    from pyspark import StorageLevel

    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    und = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), w.alias("w"))
    both = und.unionByName(und.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    total = both.groupBy("u").agg(F.sum("w").alias("_W"))
    ids = vertices.select("id").distinct()
    # every vertex also sends its current rank to itself, flagged, so one
    # join per round yields both the incoming mass and the previous rank
    share = cut_lineage(
        both.join(total, "u")
        .select("u", "v", (F.col("w") / F.col("_W")).alias("share"), F.lit(False).alias("own"))
        .unionByName(ids.select(F.col("id").alias("u"), F.col("id").alias("v"), F.lit(0.0).alias("share"),
                                F.lit(True).alias("own")))
    )
    # cached by source vertex, so that no round moves or sorts the edges again
    share = share.repartition("u").sortWithinPartitions("u").persist(StorageLevel.MEMORY_AND_DISK)
    state = cut_lineage(ids.withColumn("r", F.lit(1.0)))
    held = None
    for i in itertools.count():
        msgs = share.join(state.select(F.col("id").alias("u"), "r"), "u")
        agg = msgs.groupBy("v").agg(
            F.sum(F.when(~F.col("own"), F.col("r") * F.col("share"))).alias("_in"),
            F.max(F.when(F.col("own"), F.col("r"))).alias("_old"),
        )
        new_r = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("_in", F.lit(0.0))
        nxt = agg.select(F.col("v").alias("id"), new_r.alias("r"), (F.abs(new_r - F.col("_old")) / new_r).alias("_d"))
        # each round reads the previous one once, so the plan grows by one
        # step per round; a reliable checkpoint every fifth round cuts it
        nxt = cut_lineage(nxt) if (i + 1) % 5 == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        delta = nxt.agg(F.max("_d")).first()[0]
        if held is not None:
            held.unpersist()
        held = nxt
        state = nxt.select("id", "r")
        if delta is None or delta <= tol * reset:
            break
    state = cut_lineage(state)
    held.unpersist()
    share.unpersist()
    return state.select("id", F.col("r").alias("pagerank"))


def basket_hops(members: DataFrame, basket: str, item: str, sources: DataFrame) -> DataFrame:
    """(id, source, hops): how few baskets lead from each source (column
    ``source``, an item) to every item it reaches; two items of one basket are
    one hop apart.

    The search goes from items to their baskets and back, so no pair of items
    is ever built.  A basket is new unless the last step saw it, and an item of
    a new basket is new unless the last step reached it, so each step compares
    with the step before only and every item is written once."""
    m = cut_lineage(members.select(F.col(basket).alias("_b"), F.col(item).alias("id")).distinct())
    last = cut_lineage(sources.select(F.col("source").alias("id"), "source").distinct().join(m, "id", "left_semi"))
    reached, seen, hop = last.withColumn("hops", F.lit(0)), None, 0
    while not last.isEmpty():
        hop += 1
        found = last.join(m, "id").select("_b", "source").distinct()
        baskets = cut_lineage(found if seen is None else found.join(seen, ["_b", "source"], "left_anti"))
        items = baskets.join(m, "_b").select("id", "source").distinct()
        last, seen = cut_lineage(items.join(last, ["id", "source"], "left_anti")), baskets
        reached = reached.unionByName(last.withColumn("hops", F.lit(hop)))
    return reached


def dense_ids(df: DataFrame, col: str, out: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 in sort order.

    Values are range-partitioned and sorted within partitions; each row's
    position inside its partition plus the row count of all earlier
    partitions (a table with one row per partition) gives its global rank.
    No step gathers the values on one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ranged = values.repartitionByRange(n, "_v").sortWithinPartitions("_v")
    tagged = cut_lineage(ranged.select("_v", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")))
    # position inside a partition: the low 33 bits of the increasing id
    tagged = tagged.withColumn("_pos", F.col("_m").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_off"),
    )
    return tagged.join(F.broadcast(offsets), "_p").select(
        F.col("_v").alias(col), (F.col("_off") + F.col("_pos")).cast("long").alias(out)
    )


def _running():
    from pyspark.sql import Window

    # one row per partition, so an unpartitioned window is small
    return Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
