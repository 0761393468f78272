"""Generic operators and column functions on small hand-built rows,
including nulls, repeats and boundary values."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.functions import (
    array_pairs,
)
from lumenstat.operators import aggregate as A
from lumenstat.operators import window as W


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (2.0,), (3.0,), (None,)], "x double")
    got = [(r["bin"], r["count"]) for r in A.histogram(df, "x", 0, 2, 2).orderBy("bin").collect()]
    assert got == [(0, 1), (1, 2)]
    df = spark.createDataFrame([(0.5,)], "x double")
    assert [r["count"] for r in A.histogram(df, "x", 0, 4, 4).orderBy("bin").collect()] == [1, 0, 0, 0]


def test_upper_median(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 5), ("b", None), ("c", 7), ("c", 9), ("c", 8)], "k string, v int")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(A.upper_median("v").alias("m")).collect()}
    assert got == {"a": 3, "b": 5, "c": 8}


def test_arg_max_with_tiebreak(spark):
    df = spark.createDataFrame([("s", 20170102, 5), ("s", 20170101, 5), ("s", 20170103, 4), ("t", 1, None)], "k string, d int, v int")
    got = {r["k"]: r["d"] for r in A.arg_max(df.where(F.col("v").isNotNull()), ["k"], [F.col("v"), -F.col("d")], ["d"]).collect()}
    assert got == {"s": 20170101}


def test_pivot_and_weighted_mean(spark):
    df = spark.createDataFrame([(1, "r", 10.0), (1, "f", 100.0), (2, "r", 2.0), (2, "f", 900.0), (3, "r", 5.0)], "k int, m string, v double")
    wide = A.pivot_measures(df, ["k"], "m", "v", ["r", "f"], require_all=True)
    assert wide.count() == 2
    w = wide.agg(A.weighted_mean("r", "f").alias("w")).collect()[0]["w"]
    assert w == pytest.approx(2.8)


def test_prefix_sum_matches_running_total(spark):
    df = spark.range(0, 500).select(F.col("id").alias("o"), (F.col("id") % 7).alias("v"))
    got = {r["o"]: r["before"] for r in W.prefix_sum(df, "o", "v", partitions=5).collect()}
    total = 0
    for o in range(500):
        assert got[o] == total
        total += o % 7


def test_lag_delta_and_forward_fill(spark):
    df = spark.createDataFrame(
        [("s", dt.date(2017, 1, 31), 100, "x"), ("s", dt.date(2017, 2, 1), 120, None), ("s", dt.date(2017, 2, 9), 200, None)],
        "k string, d date, v int, h string",
    )
    got = [r["delta"] for r in W.lag_delta(df, ["k"], "d", "v", max_gap=1).orderBy("d").collect()]
    assert got == [None, 20, None]
    assert [r["h"] for r in W.forward_fill(df, ["k"], "d", "h").orderBy("d").collect()] == ["x", "x", "x"]


def test_array_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "items array<string>")
    got = [sorted((p["src"], p["dst"]) for p in r["p"]) for r in df.select(array_pairs("items").alias("p")).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]


def test_scan_xml_terms_from_files(spark, tmp_path):
    from lumenstat.plans.citations import extract_terms
    from lumenstat.sources.xml_terms import scan_xml_records

    # made-up citation file with two records, one repeated PMID and an entity
    xml = (
        "<Set><MedlineCitation><PMID>1</PMID><MeshHeadingList>"
        '<MeshHeading><DescriptorName MajorTopicYN="Y">A &amp; B</DescriptorName></MeshHeading>'
        '<MeshHeading><DescriptorName MajorTopicYN="N"> C </DescriptorName><QualifierName>q</QualifierName></MeshHeading>'
        "</MeshHeadingList></MedlineCitation>"
        "<MedlineCitation><PMID>1</PMID><MeshHeadingList>"
        '<MeshHeading><DescriptorName MajorTopicYN="Y">A &amp; B</DescriptorName></MeshHeading>'
        "</MeshHeadingList></MedlineCitation>"
        "<MedlineCitation><PMID>2</PMID></MedlineCitation></Set>"
    )
    path = os.path.join(tmp_path, "c.xml")
    with open(path, "w") as fh:
        fh.write(xml)
    terms, _ = extract_terms(scan_xml_records(spark, path))
    got = sorted(tuple(r) for r in terms.collect())
    assert got == [(1, "A & B", True), (1, "C", False)]
    assert [tuple(r) for r in terms.where("major").collect()] == [(1, "A & B", True)]


def test_pairs_of_a_dominant_basket_do_not_depend_on_blocks(spark):
    from lumenstat.operators.graph import pair_edges

    # one basket of 60 items, and small ones that share some of them
    rows = [(0, i) for i in range(60)] + [(1, 3), (1, 4), (2, 3), (2, 4), (2, 4), (3, 99), (None, 1), (None, 2)]
    members = spark.createDataFrame(rows, "basket int, item int")
    want = {(i, j): 1 for i in range(60) for j in range(i + 1, 60)} | {(3, 4): 3}
    for block in (7, 1000):
        edges = pair_edges(members, "basket", "item", block=block).collect()
        assert len(edges) == len(want) and {(e["src"], e["dst"]): e["weight"] for e in edges} == want
