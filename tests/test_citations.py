"""Citation terms and the term graph: reference SQL, plus plain-Python
brute-force versions of components, PageRank and shortest paths."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.operators.graph import basket_hops, connected_components, dense_ids, pagerank
from lumenstat.plans import citations as C
from lumenstat.plans import citations_sql as Q
from lumenstat.sources.xml_terms import scan_xml_records
from lumenstat.tables import SCHEMAS
from tests.conftest import check_against_sql, duck, sf_dir

CASES = [
    (C.citation_terms_extract, Q.CITATION_TERMS_EXTRACT_SQL),
    (C.citation_top_terms, Q.CITATION_TOP_TERMS_SQL),
    (C.term_cooccurrence_edges, Q.TERM_COOCCURRENCE_EDGES_SQL),
    (C.term_graph_pair_counts, Q.TERM_GRAPH_PAIR_COUNTS_SQL),
    (C.term_degrees, Q.TERM_DEGREES_SQL),
    (C.term_degree_histogram, Q.TERM_DEGREE_HISTOGRAM_SQL),
    (C.term_vocabulary_ids, Q.TERM_VOCABULARY_IDS_SQL),
    (C.term_trends, Q.TERM_TRENDS_SQL),
]


def _odd():
    return sf_dir("0.01").replace("sf0.01", "odd")


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_against_sql(spark, fn, sql, sf):
    check_against_sql(spark, fn, sql, sf_dir(sf) if sf != "odd" else _odd())


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_frequent_sets_match_counting_all_subsets(spark, sf):
    terms = duck("WITH " + Q._TERMS + " SELECT DISTINCT pmid, term FROM terms", sf_dir(sf))
    baskets = [set(b) for b in terms.groupby("pmid")["term"].agg(list)]
    n, single = len(baskets), terms["term"].value_counts()
    least = max(2, math.ceil(n / 200))
    known = {(): baskets}
    want = {}
    while known:  # every set that is frequent grows by one later term at a time
        longer = {}
        for items, holding in known.items():
            for term in {t for b in holding for t in b if not items or t > items[-1]}:
                left = [b for b in holding if term in b]
                if len(left) >= least:
                    longer[*items, term] = left
        known = longer
        want |= {k: len(v) for k, v in known.items() if len(k) > 2}
    got = {tuple(r["terms"]): r for r in C.term_frequent_sets(spark, sf_dir(sf)).collect()}
    assert {k: r["citations"] for k, r in got.items()} == want and want
    for items, r in got.items():
        assert r["size"] == len(items)
        assert r["lift"] == pytest.approx(want[items] / n / math.prod(single[t] / n for t in items))


def test_no_set_is_frequent_in_a_single_citation(spark):
    one = spark.createDataFrame([(["a", "b", "c"],)], "terms array<string>")
    assert C.frequent_sets(one, "terms", 0.005).count() == 0


def _graph(folder, mode):
    e = duck("WITH " + Q._TERMS + f" SELECT src, dst FROM edges WHERE mode = '{mode}'", folder)
    v = duck("WITH " + Q._TERMS + f" SELECT DISTINCT term FROM members WHERE mode = '{mode}'", folder)
    adj = defaultdict(set)
    for s, d in zip(e["src"], e["dst"]):
        adj[s].add(d)
        adj[d].add(s)
    return list(v["term"]), adj


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_components_match_bfs(spark, sf):
    folder = sf_dir(sf) if sf != "odd" else _odd()
    got = {(r["mode"], r["term"]): r["component"] for r in C.term_components(spark, folder).collect()}
    for mode in C.MODES:
        verts, adj = _graph(folder, mode)
        seen = {}
        for v in verts:
            if v in seen:
                continue
            comp, q = {v}, deque([v])
            while q:
                x = q.popleft()
                for y in adj[x]:
                    if y not in comp:
                        comp.add(y)
                        q.append(y)
            root = min(comp)
            for x in comp:
                seen[x] = root
        assert {t: got[(mode, t)] for t in verts} == seen
        assert sum(1 for k in got if k[0] == mode) == len(verts)


def test_pagerank_close_to_fixed_point(spark):
    folder = sf_dir("0.01")
    got = C.term_pagerank(spark, folder).toPandas()
    for mode in C.MODES:
        verts, adj = _graph(folder, mode)
        r = {v: 1.0 for v in verts}
        for _ in range(1000):
            nr = {v: 0.15 + 0.85 * sum(r[u] / len(adj[u]) for u in adj[v]) for v in verts}
            done = max(abs(nr[v] - r[v]) for v in verts) < 1e-12
            r = nr
            if done:
                break
        rows = got[got["mode"] == mode].sort_values("rank")
        assert len(rows) == min(10, len(verts))
        ordered = sorted(verts, key=lambda v: (-r[v], v))
        for row in rows.itertuples():
            assert row.pagerank == pytest.approx(r[row.term], rel=0.01)
            assert abs(r[row.term] - r[ordered[row.rank - 1]]) <= 0.01 * r[ordered[row.rank - 1]]


def test_weighted_pagerank_close_to_fixed_point(spark):
    folder = sf_dir("0.01").replace("sf0.01", "odd")
    got = C.term_pagerank_weighted(spark, folder).toPandas()
    edges = C.term_cooccurrence_edges(spark, folder).toPandas()
    for mode, rows in got.groupby("mode"):
        place = {t: i for i, t in enumerate(rows["term"])}
        mine = edges[edges["mode"] == mode]
        a, b = mine["src"].map(place).to_numpy(), mine["dst"].map(place).to_numpy()
        for value, rank, w in (("pagerank", "rank", mine["citations"].to_numpy(float)),
                               ("unweighted_pagerank", "unweighted_rank", np.ones(len(mine)))):
            src, dst, w = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([w, w])
            total = np.bincount(src, w, len(place))
            r = np.ones(len(place))
            for _ in range(300):
                r = 0.15 + 0.85 * np.bincount(dst, r[src] * w / total[src], len(place))
            assert np.allclose(rows[value], r, rtol=0.01)
            ordered = rows.sort_values([value, "term"], ascending=[False, True])
            assert list(ordered[rank]) == list(range(1, len(place) + 1))


def test_shortest_paths_match_bfs(spark):
    folder = sf_dir("0.01")
    got = {(r["term"], r["landmark"]): r["hops"] for r in C.term_shortest_paths(spark, folder).collect()}
    verts, adj = _graph(folder, "all")
    present = [lm for lm in C.DEFAULT_LANDMARKS if lm in set(verts)]
    assert present
    for lm in present:
        dist, q = {lm: 0}, deque([lm])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for v in verts:
            assert got[(v, lm)] == dist.get(v)
    assert len(got) == len(verts) * len(present)


def test_small_graph_laws(spark):
    # baskets [a, b], [b, a], [c], []: one edge of weight 2, c isolated
    members = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (2, "a"), (3, "c")], "pmid long, term string")
    from lumenstat.operators.graph import pair_edges, vertex_degrees

    e = pair_edges(members, "pmid", "term")
    assert [tuple(r) for r in e.collect()] == [("a", "b", 2)]
    v = members.select(F.col("term").alias("id")).distinct()
    comps = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert comps == {"a": "a", "b": "a", "c": "c"}
    deg = {r["id"]: r["degree"] for r in vertex_degrees(e).collect()}
    assert deg == {"a": 1, "b": 1}
    pr = {r["id"]: r["pagerank"] for r in pagerank(v, e).collect()}
    assert pr["c"] == pytest.approx(0.15) and pr["a"] == pytest.approx(1.0, rel=0.02)
    src = spark.createDataFrame([("a",)], "source string")
    pairs = e.select(F.struct("src", "dst").alias("pair"), F.explode(F.array("src", "dst")).alias("id"))
    hops = {r["id"]: r["hops"] for r in basket_hops(pairs, "pair", "id", src).collect()}
    assert hops == {"a": 0, "b": 1}


def test_long_path_components_and_dense_ids(spark):
    n = 200
    ids = [f"v{i:04d}" for i in range(n)]
    # a path in scrambled order: the least vertex sits in the middle
    order = ids[100:] + ids[:100][::-1]
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:])), "src string, dst string")
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    comps = {r["component"] for r in connected_components(v, edges).collect()}
    assert comps == {"v0000"}
    d = {r["id"]: r["n"] for r in dense_ids(v.withColumnRenamed("id", "t"), "t", out="n").withColumnRenamed("t", "id").collect()}
    assert d == {x: i for i, x in enumerate(sorted(ids))}


def test_unparsable_record_is_rejected(spark):
    # made-up records: one well formed, one cut off
    good = '<MedlineCitation><PMID Version="1">5</PMID><MeshHeadingList><MeshHeading><DescriptorName MajorTopicYN="Y"> A &amp; B </DescriptorName></MeshHeading></MeshHeadingList></MedlineCitation>'
    recs = spark.createDataFrame([("f", 1, good), ("f", 2, "<MedlineCitation><PMID>6</PMID>")], SCHEMAS["citation_records"])
    terms, rejects = C.extract_terms(recs)
    assert [tuple(r) for r in terms.collect()] == [(5, "A & B", True)]
    assert [tuple(r) for r in rejects.collect()] == [("f", 2)]


def test_markup_inside_names_and_abstracts_belongs_to_their_text(spark):
    # made-up record: names with markup, CDATA, comments and odd attributes
    names = """<DescriptorName UI='a>"b' MajorTopicYN='Y'>Q <![CDATA[& A </DescriptorName>]]> Set</DescriptorName>
        <DescriptorName MajorTopicYN="N">Fe<sub>2</sub>O<!-- </DescriptorName> --></DescriptorName><DescriptorName/>
        <!-- <DescriptorName>Hidden</DescriptorName> --><![CDATA[<DescriptorName>Quoted</DescriptorName>]]>
        <DescriptorName UI="x/">Plain</DescriptorName ><DescriptorNameList>No name</DescriptorNameList>"""
    long = "word &lt; <i>x</i> " * 5_000
    abstract = f"<AbstractText>CO<sub>2</sub> levels</AbstractText><AbstractText/><AbstractText> {long}</AbstractText>"
    record = f"<MedlineCitation><PMID>5</PMID>{abstract}<List>{names}</List></MedlineCitation>"
    recs = spark.createDataFrame([("f", 1, record)], SCHEMAS["citation_records"])
    terms, _ = C.extract_terms(recs)
    assert {tuple(r) for r in terms.collect()} == {
        (5, "Q & A </DescriptorName> Set", True), (5, "Fe2O", False), (5, "Plain", False)
    }
    catalog, _ = C.citation_catalog(recs)
    row = catalog.first()
    assert row["abstract"] == "CO2 levels " + ("word < x " * 5_000).strip()
    assert (row["descriptors"], row["major_descriptors"]) == (3, 1)


def test_catalog_from_xml_files(spark, tmp_path):
    # made-up file: a whole record, one that is cut off, one without its own
    # number, and one with an impossible date and no texts
    (tmp_path / "a.xml").write_text("""<?xml version="1.0"?>
<MedlineCitationSet>
<MedlineCitation Owner="X"><PMID Version="1">5</PMID><DateCreated><Year>2010</Year><Month>07</Month><Day>05</Day></DateCreated>
<Article><ArticleTitle> Pepper &amp; Salt </ArticleTitle><Abstract><AbstractText>One.</AbstractText><AbstractText> Two. </AbstractText></Abstract></Article>
<Other><DescriptorName MajorTopicYN="Y">B</DescriptorName></Other>
<MeshHeadingList><MeshHeading><DescriptorName MajorTopicYN="N">A</DescriptorName></MeshHeading>
<MeshHeading><DescriptorName MajorTopicYN="N">B</DescriptorName></MeshHeading></MeshHeadingList></MedlineCitation>
<MedlineCitation><PMID>6</PMID><Article>
<MedlineCitation><Comments><PMID>7</PMID></Comments></MedlineCitation>
<MedlineCitation><PMID>8</PMID><DateCreated><Year>2010</Year><Month>02</Month><Day>30</Day></DateCreated></MedlineCitation>
</MedlineCitationSet>
""")
    C.write_catalog(scan_xml_records(spark, str(tmp_path / "a.xml")), str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out" / "citation_catalog")).orderBy("pmid").collect()
    assert [tuple(r) for r in rows] == [
        (5, dt.date(2010, 7, 5), "Pepper & Salt", "One. Two.", 2, 1), (8, None, None, None, 0, 0),
    ]
    rejects = spark.read.parquet(str(tmp_path / "out" / "citation_catalog_rejects")).collect()
    assert sorted("<PMID>6" in r["record_xml"] for r in rejects) == [False, True]


@pytest.mark.parametrize("hub_edges", [100, 1_000_000])
def test_components_with_a_hub(spark, hub_edges):
    """One vertex has over half of all edges."""
    edges = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 7000)] + [(2999, 8000), (8000, 7000)]
    e = spark.createDataFrame(edges, "src long, dst long")
    v = e.select(F.explode(F.array("src", "dst")).alias("id")).unionByName(spark.createDataFrame([(9999,)], "id long"))
    got = connected_components(v, e, hub_edges).groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(0, 3000 + 2001 + 1), (9999, 1)}
