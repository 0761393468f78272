"""Wage and vote analyses: reference SQL, k-means laws and agreement laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.plans import wages as Wg
from lumenstat.plans import wages_sql as Q
from tests.conftest import check_against_sql, sf_dir

CASES = [
    (Wg.county_features_build, Q.COUNTY_FEATURES_BUILD_SQL),
    (Wg.wage_record_counts, Q.WAGE_RECORD_COUNTS_SQL),
    (Wg.wage_top_industries_by_rows, Q.WAGE_TOP_INDUSTRIES_BY_ROWS_SQL),
    (Wg.wage_top_industries_by_wages, Q.WAGE_TOP_INDUSTRIES_BY_WAGES_SQL),
    (Wg.county_profile_build, Q.COUNTY_PROFILE_BUILD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_against_sql(spark, fn, sql, sf):
    check_against_sql(spark, fn, sql, sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd"))


def test_kmeans_assignment_is_nearest_implied_centroid(spark):
    folder = sf_dir("0.1")
    feats = Wg.county_features_build(spark, folder).dropna(subset=list(Wg.FEATURES)).toPandas()
    got = Wg.county_vote_kmeans(spark, folder).toPandas()
    x = feats.set_index("fips")[list(Wg.FEATURES)].astype(float)
    x = x.div(np.sqrt((x**2).sum(axis=1)), axis=0)
    lab = got.set_index("fips")["cluster"].reindex(x.index)
    assert lab.notna().all()
    centers = {c: x[lab == c].mean().to_numpy() for c in sorted(lab.unique())}
    for fips, row in x.iterrows():
        d = {c: np.sum((row.to_numpy() - m) ** 2) for c, m in centers.items()}
        assert d[lab[fips]] <= min(d.values()) + 1e-9


def test_agreement_ignores_cluster_numbering(spark):
    rows = [(i, i % 2, int(i % 4 == 0)) for i in range(20)]
    df = spark.createDataFrame(rows, "fips long, cluster int, label int")
    a = Wg.agreement(df, 2).collect()[0]["agreement"]
    swapped = df.withColumn("cluster", 1 - F.col("cluster"))
    b = Wg.agreement(swapped, 2).collect()[0]["agreement"]
    assert a == b and a >= 0.5


def test_county_cluster_vote_agreement_laws(spark):
    out = {r["k"]: r for r in Wg.county_cluster_vote_agreement(spark, sf_dir("0.01")).collect()}
    assert set(out) == {2, 3}
    for k, r in out.items():
        assert r["agreement"] >= 1.0 / k - 1e-12
