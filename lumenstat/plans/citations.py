"""Subject-term analyses of citation records and the term co-occurrence
graph.

Each ``citation_records`` row holds one ``MedlineCitation`` XML element.  The
records are parsed on the executors with Spark's XML reader; a record that
does not parse goes to a reject output.  Terms are the texts of the
``DescriptorName`` elements of the record's ``MeshHeadingList`` (qualifiers
are not terms), with entities decoded and surrounding white space removed.

Graph modes: ``all`` uses every term of a citation, ``major`` only the terms
flagged ``MajorTopicYN="Y"`` in that citation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.operators.aggregate import top_k
from lumenstat.operators.graph import (
    basket_hops,
    connected_components,
    degree_histogram,
    dense_ids,
    pagerank,
    pair_edges,
    vertex_degrees,
)
from lumenstat.session import cut_lineage
from lumenstat.sources.xml_terms import elements
from lumenstat.tables import load

MODES = ("all", "major")

RECORD_SCHEMA = "PMID STRUCT<_VALUE: STRING>, _corrupt_record STRING"
MAJOR = '@MajorTopicYN="Y"'


def parse_records(records: DataFrame, *keep: str) -> DataFrame:
    """Each record parsed: file_name, record_no, pmid, corrupt, and the names
    of its descriptors at any depth, ``major`` and ``minor``; then the columns
    of ``keep``."""
    parsed = records.select(
        "file_name",
        "record_no",
        "record_xml",
        F.from_xml(
            "record_xml", RECORD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
        ).alias("x"),
    )
    pmid = F.trim(F.col("x.PMID._VALUE")).try_cast("long")
    corrupt = F.col("x._corrupt_record").isNotNull() | pmid.isNull()

    # an element's text is that of all markup inside it; paths are only evaluated on records that parse
    named = F.when(
        ~corrupt,
        F.transform(elements("record_xml", "DescriptorName"), lambda e: F.xpath_string(e, F.lit(f"concat(/*/{MAJOR}, ':', /*)"))),
    )
    flagged = parsed.select("file_name", "record_no", pmid.alias("pmid"), corrupt.alias("corrupt"), named.alias("named"), *keep)

    def names(major: str) -> Column:
        return F.transform(F.filter("named", lambda n: n.startswith(major)), lambda n: F.substr(n, F.lit(len(major) + 1)))

    return flagged.select(
        "file_name", "record_no", "pmid", "corrupt", names("true:").alias("major"), names("false:").alias("minor"), *keep
    )


def extract_terms(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(terms, rejects).  Terms: distinct (pmid, term, major).  Rejects:
    file_name, record_no of records that do not parse or carry no PMID."""
    parsed = parse_records(records)
    rejects = parsed.where("corrupt").select("file_name", "record_no")
    def flag(names: str, major: bool) -> Column:
        return F.transform(names, lambda n: F.struct(n.alias("name"), F.lit(major).alias("major")))

    terms = (
        parsed.where(~F.col("corrupt"))
        .select("pmid", F.explode(F.concat(flag("major", True), flag("minor", False))).alias("d"))
        .select("pmid", F.regexp_replace("d.name", r"^\s+|\s+$", "").alias("term"), "d.major")
        .where(F.length("term") > 0)
        .distinct()
    )
    return terms, rejects


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms, _ = extract_terms(load(spark, data_dir, "citation_records"))
    return terms


def citation_terms_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pmid, term, major) over all records."""
    return _terms(spark, data_dir)


def write_terms(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the term table and the unparsable records."""
    terms, rejects = extract_terms(load(spark, data_dir, "citation_records"))
    terms.write.mode(mode).parquet(f"{out_dir}/citation_terms")
    rejects.write.mode(mode).parquet(f"{out_dir}/citation_rejects")


def created_on(record: str) -> Column:
    """The creation date of a record; null when missing or impossible."""
    parts = [F.xpath_string(record, F.lit(f"/*/DateCreated/{part}")) for part in ("Year", "Month", "Day")]
    return F.try_to_date(F.concat_ws("-", *[F.regexp_replace(part, r"^\s+|\s+$", "") for part in parts]), "y-M-d")


def citation_catalog(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog, rejects).  Catalog: one row per pmid with its creation date
    (null when missing or impossible), title, abstract, and how many distinct
    terms it has, in all and flagged major; of records that share a pmid, one
    is taken whole.  Rejects: records that do not parse or carry no pmid, as
    they came."""
    parsed = parse_records(records, "record_xml")

    def text(value: Column) -> Column:
        return F.nullif(F.regexp_replace(value, r"^\s+|\s+$", ""), F.lit(""))

    def names(listed: Column) -> Column:
        return F.array_distinct(F.array_compact(F.transform(listed, text)))

    paragraphs = F.transform(elements("record_xml", "AbstractText"), lambda e: F.xpath_string(e, F.lit("/*")))
    row = F.struct(
        created_on("record_xml").alias("created"),
        text(F.xpath_string("record_xml", F.lit("//ArticleTitle"))).alias("title"),
        text(F.array_join(F.array_compact(F.transform(paragraphs, text)), " ")).alias("abstract"),
        F.size(names(F.concat("major", "minor"))).cast("long").alias("descriptors"),
        F.size(names(F.col("major"))).cast("long").alias("major_descriptors"),
    )
    catalog = parsed.where(~F.col("corrupt")).select("pmid", row.alias("row")).groupBy("pmid").agg(F.max("row").alias("row"))
    return catalog.select("pmid", "row.*"), parsed.where("corrupt").select("file_name", "record_no", "record_xml")


def write_catalog(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the catalog and the unusable records."""
    catalog, rejects = citation_catalog(records)
    catalog.write.mode(mode).parquet(f"{out_dir}/citation_catalog")
    rejects.write.mode(mode).parquet(f"{out_dir}/citation_catalog_rejects")


def members_by_mode(terms: DataFrame) -> DataFrame:
    """Distinct (mode, pmid, term): every term belongs to mode ``all``, and a
    term flagged major in a citation also to mode ``major``.  Both graphs then
    come out of one pipeline keyed by mode, from one parse of the records."""
    modes = F.when(F.col("major"), F.array(F.lit("all"), F.lit("major"))).otherwise(F.array(F.lit("all")))
    return terms.select(F.explode(modes).alias("mode"), "pmid", "term").distinct()


def graph_by_mode(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices ``mode, id``, edges ``mode, src, dst, weight``) of both modes."""
    members = members_by_mode(terms)
    vertices = members.select("mode", F.col("term").alias("id")).distinct()
    return vertices, pair_edges(members, "pmid", "term", by=["mode"])


def _graphs_materialized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both modes' vertex and edge tables written once to the checkpoint
    folder, for the iterative jobs that scan them many times."""
    v, e = graph_by_mode(_terms(spark, data_dir))
    return cut_lineage(v), cut_lineage(e)


def _top_per_mode(per: DataFrame, order, k: int) -> DataFrame:
    out = None
    for mode in MODES:
        part = top_k(per.where(F.col("mode") == mode), order, k)
        out = part if out is None else out.unionByName(part)
    return out


def citation_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per mode, the ``k`` terms listed by the most citations."""
    per = members_by_mode(_terms(spark, data_dir)).groupBy("mode", "term").agg(F.count(F.lit(1)).alias("citations"))
    return _top_per_mode(per, [F.col("citations").desc(), "term"], k).select("mode", "rank", "term", "citations")


def frequent_sets(baskets: DataFrame, items: str, least_share: float, least_baskets: int = 2, least_size: int = 3) -> DataFrame:
    """(items, size, baskets, lift) of every set of ``least_size`` items and
    more that enough baskets hold completely, sorted; ``lift`` is how many
    times more baskets hold it than if its items fell independently."""
    from pyspark.ml.fpm import FPGrowth

    baskets = cut_lineage(baskets)  # read once to count and once per pass of the model
    total = baskets.count()
    least = max(least_baskets, math.ceil(least_share * total - 1e-9))
    # the model rounds support times rows up, so half a basket below gives the exact count
    model = FPGrowth(itemsCol=items, minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets)
    found = cut_lineage(model.freqItemsets.where(F.col("freq") >= least))
    # baskets have few items, so few items can be in a given share of them
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("p"))
    sets = found.where(F.size("items") >= least_size).select(F.array_sort("items").alias("items"), "freq")
    chance = F.aggregate(F.array_sort(F.collect_list("p")), F.lit(1.0), lambda product, p: product * p)
    return (
        sets.select("items", "freq", F.explode("items").alias("item"))
        .join(single, "item")
        .groupBy("items", "freq")
        .agg(chance.alias("chance"))
        .select("items", F.size("items").alias("size"), F.col("freq").alias("baskets"), (F.col("freq") / total / F.col("chance")).alias("lift"))
    )


def term_frequent_sets(spark: SparkSession, data_dir: str, least_share: float = 0.005) -> DataFrame:
    """Sets of three terms and more that at least two citations and
    ``least_share`` of all those with terms carry together."""
    baskets = _terms(spark, data_dir).groupBy("pmid").agg(F.collect_set("term").alias("terms"))
    sets = frequent_sets(baskets, "terms", least_share)
    return sets.select(F.col("items").alias("terms"), "size", F.col("baskets").alias("citations"), "lift")


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: its citations, first and last year, the year in which the
    largest share of that year's citations carried it, and the yearly change of
    that share by least squares over all years, those without it as zero."""
    parsed = parse_records(load(spark, data_dir, "citation_records"), "record_xml").where("not corrupt")
    dates = parsed.select("pmid", F.year(created_on("record_xml")).alias("year"))
    years = dates.groupBy("pmid").agg(F.min("year").alias("year")).where("year is not null")
    per_year = years.groupBy("year").agg(F.count(F.lit(1)).alias("all"))
    middle = per_year.agg(F.avg("year")).scalar()
    spread = per_year.agg(F.nullif(F.var_pop("year") * F.count(F.lit(1)), F.lit(0.0))).scalar()
    shares = (
        _terms(spark, data_dir)
        .select("pmid", "term")
        .distinct()
        .join(years, "pmid")
        .groupBy("term", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(per_year), "year")  # a row for each calendar year
        .select("*", (F.col("n") / F.col("all")).alias("share"))
        .select("*", ((F.col("year") - middle) * F.col("share") / spread).alias("rise"))
    )
    return shares.groupBy("term").agg(
        F.sum("n").alias("citations"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max_by("year", F.struct("share", -F.col("year"))).alias("peak_year"),
        F.sum("rise").alias("slope"),
    )


def term_cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode, one row per unordered term pair sharing a citation."""
    _, e = graph_by_mode(_terms(spark, data_dir))
    return e.select("mode", "src", "dst", F.col("weight").alias("citations"))


def write_term_graph(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write vertex and edge tables of both modes."""
    v, e = _graphs_materialized(spark, data_dir)
    v.write.mode(mode).parquet(f"{out_dir}/term_vertices")
    e.write.mode(mode).parquet(f"{out_dir}/term_edges")


def term_graph_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode: vertices, possible pairs n(n-1)/2 and observed pairs."""
    v, e = graph_by_mode(_terms(spark, data_dir))
    nv = v.groupBy("mode").agg(F.count(F.lit(1)).alias("vertices"))
    ne = e.groupBy("mode").agg(F.count(F.lit(1)).alias("edges"))
    return nv.join(ne, "mode", "left").select(
        "mode", "vertices",
        F.expr("vertices * (vertices - 1) div 2").alias("possible_pairs"),
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
    )


def term_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode, the number of distinct neighbours of each connected term."""
    _, e = graph_by_mode(_terms(spark, data_dir))
    return vertex_degrees(e, by=["mode"]).select("mode", F.col("id").alias("term"), "degree")


def term_degree_histogram(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Per mode, term degrees in bins of ``width``, empty bins included."""
    _, e = graph_by_mode(_terms(spark, data_dir))
    return degree_histogram(vertex_degrees(e, by=["mode"]), width, by=["mode"]).select(
        "mode", "bin", "lo", "hi", F.col("count").alias("terms")
    )


def term_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode, the component of every term: its smallest reachable term.

    Linking each term to the smallest one of its citation connects the same
    terms as all pairs would, with one edge per term and citation.  Both modes
    are parts of one graph, so one loop serves them."""
    members = members_by_mode(_terms(spark, data_dir)).select("pmid", F.struct("mode", "term").alias("id"))
    linked = members.groupBy("pmid", "id.mode").agg(F.min("id").alias("src"), F.collect_set("id").alias("ids"))
    linked = cut_lineage(linked.select("src", F.explode("ids").alias("dst")).distinct())
    found = connected_components(linked.select(F.col("dst").alias("id")), linked)
    return found.select("id.mode", "id.term", F.col("component.term").alias("component"))


def term_component_sizes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per mode: number of components and the ``k`` largest, by size."""
    sizes = term_components(spark, data_dir).groupBy("mode", "component").agg(F.count(F.lit(1)).alias("size"))
    counts = sizes.groupBy("mode").agg(F.count(F.lit(1)).alias("components"))
    top = _top_per_mode(sizes, [F.col("size").desc(), "component"], k)
    return top.join(counts, "mode").select("mode", "components", "rank", "component", "size")


def term_pagerank(spark: SparkSession, data_dir: str, k: int = 10, tol: float = 0.01) -> DataFrame:
    """Per mode, the ``k`` terms with the highest PageRank (each edge both
    ways, weight 1)."""
    v, e = _graphs_materialized(spark, data_dir)
    ranks = pagerank(*_one_graph(v, e), tol=tol).select("id.mode", "id.term", "pagerank")
    return _top_per_mode(ranks, [F.col("pagerank").desc(), "term"], k).select("mode", "rank", "term", "pagerank")


def _one_graph(vertices: DataFrame, edges: DataFrame, *kinds: tuple[str, Column]) -> tuple[DataFrame, DataFrame]:
    """The graphs of all modes as separate parts of one, so that one loop ranks
    them all.  Each of ``kinds``, a name and an edge weight, adds its own copy."""
    kinds = kinds or (("", F.lit(1)),)
    names = F.explode(F.array(*[F.lit(name) for name, _ in kinds])).alias("kind")
    weights = F.inline(F.array(*[F.struct(F.lit(name).alias("kind"), w.cast("double").alias("w")) for name, w in kinds]))

    def key(term: str) -> Column:
        return F.struct("kind", "mode", F.col(term).alias("term"))

    ids = vertices.select("mode", "id", names).select(key("id").alias("id"))
    links = edges.select("mode", "src", "dst", weights).select(key("src").alias("src"), key("dst").alias("dst"), "w")
    return ids, links.withColumnRenamed("w", "weight")


def _places(ranks: DataFrame, value: str, out: str) -> DataFrame:
    """(mode, term, ``value``, ``out``): each term's place in its mode by
    descending ``value``, ties to the smaller term, numbered over sorted
    partitions rather than in one task a mode."""
    order = F.struct("mode", (-F.col(value)).alias("down"), "term")
    numbered = dense_ids(ranks.select(order.alias("place")), "place", out="n")
    first = numbered.groupBy(F.col("place.mode").alias("mode")).agg(F.min("n").alias("first"))
    return numbered.select("place.mode", "place.term", (-F.col("place.down")).alias(value), "n").join(
        F.broadcast(first), "mode"  # one row a mode
    ).select("mode", "term", value, (F.col("n") - F.col("first") + 1).cast("int").alias(out))


def term_pagerank_weighted(spark: SparkSession, data_dir: str, tol: float = 0.01) -> DataFrame:
    """Per mode and term, PageRank with edges weighted by shared citations
    next to PageRank with equal edges, and the term's place by each."""
    v, e = _graphs_materialized(spark, data_dir)
    both = _one_graph(v, e, ("weighted", F.col("weight")), ("equal", F.lit(1)))
    ranks = pagerank(*both, weight="weight", tol=tol).select("id.kind", "id.mode", "id.term", "pagerank")
    weighted = _places(ranks.where("kind = 'weighted'"), "pagerank", "rank")
    equal = _places(
        ranks.where("kind = 'equal'").withColumnRenamed("pagerank", "unweighted_pagerank"), "unweighted_pagerank",
        "unweighted_rank",
    )
    return weighted.join(equal, ["mode", "term"]).select(
        "mode", "term", "pagerank", "rank", "unweighted_pagerank", "unweighted_rank"
    )


DEFAULT_LANDMARKS = ("Subjects, Human", "Cohort Designs")


def term_shortest_paths(spark: SparkSession, data_dir: str, landmarks: Sequence[str] = DEFAULT_LANDMARKS) -> DataFrame:
    """Hops from every term of the full graph to each landmark present in it;
    null when unreachable."""
    members = cut_lineage(_terms(spark, data_dir).select("pmid", "term").distinct())
    terms = members.select("term").distinct()
    sources = terms.where(F.col("term").isin(list(landmarks))).select(F.col("term").alias("source"))
    hops = basket_hops(members, "pmid", "term", sources).withColumnsRenamed({"id": "term", "source": "landmark"})
    present = sources.agg(F.collect_list("source")).scalar()
    grid = terms.select("term", F.explode(present).alias("landmark"))
    return grid.join(hops, ["term", "landmark"], "left").select("term", "landmark", "hops")


def term_vocabulary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 for all distinct terms in code point order."""
    return dense_ids(_terms(spark, data_dir).select("term"), "term", out="id")
