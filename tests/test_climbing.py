"""Climbing analyses: reference SQL, the regression's closed form and the
route PageRank against a plain-Python power iteration."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from lumenstat.plans import climbing as K
from lumenstat.plans import climbing_sql as Q
from tests.conftest import check_against_sql, duck, sf_dir

CASES = [
    (K.ascent_clean_load, Q.ASCENT_CLEAN_LOAD_SQL),
    (K.climb_profile_completeness, Q.CLIMB_PROFILE_COMPLETENESS_SQL),
    (K.climb_growth, Q.CLIMB_GROWTH_SQL),
    (K.climb_body_regression, Q.CLIMB_BODY_REGRESSION_SQL),
    (K.climb_route_edges, Q.CLIMB_ROUTE_EDGES_SQL),
    (K.climb_grade_summary, Q.CLIMB_GRADE_SUMMARY_SQL),
    (K.describe_profiles, Q.DESCRIBE_COLUMNS_SQL),
    (K.climb_route_popularity, Q.CLIMB_ROUTE_POPULARITY_SQL),
    (K.climb_progress_curve, Q.CLIMB_PROGRESS_CURVE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_against_sql(spark, fn, sql, sf):
    check_against_sql(spark, fn, sql, sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd"))


def test_route_names_and_exclusions(spark):
    # made-up ascents of one climber: "x " and "x" are one route, "?" is unknown
    df = spark.createDataFrame([(1, 7, "x "), (2, 7, "x"), (3, 7, "y"), (4, 7, "?"), (4, 7, "?")], "id long, user_id long, name string")
    members = K.route_members(K.unique_ascents(df))
    from lumenstat.operators.graph import pair_edges

    assert [tuple(r) for r in pair_edges(members, "user_id", "route").collect()] == [("x", "y", 1)]


def test_route_pagerank_close_to_fixed_point(spark):
    folder = sf_dir("0.1")
    got = K.climb_route_pagerank(spark, folder).toPandas()
    e = duck("WITH " + Q._UNIQUE + r""",
      m AS (SELECT DISTINCT user_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS route FROM a WHERE id % 10 = 0),
      k AS (SELECT * FROM m WHERE route NOT IN ('', '?'))
      SELECT x.route AS s, y.route AS d, count(*) AS w FROM k x JOIN k y ON x.user_id = y.user_id AND x.route < y.route GROUP BY ALL""", folder)
    v = duck("WITH " + Q._UNIQUE + r""" SELECT DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g') AS r FROM a
      WHERE id % 10 = 0 AND regexp_replace(name, '^\s+|\s+$', '', 'g') NOT IN ('', '?')""", folder)
    nbr = defaultdict(list)
    for s, d, w in zip(e["s"], e["d"], e["w"]):
        nbr[s].append((d, w))
        nbr[d].append((s, w))
    W = {u: sum(w for _, w in nbr[u]) for u in nbr}
    r = {x: 1.0 for x in v["r"]}
    for _ in range(2000):
        nr = {x: 0.15 + 0.85 * sum(r[u] * w / W[u] for u, w in nbr[x]) for x in r}
        if max(abs(nr[x] - r[x]) for x in r) < 1e-12:
            r = nr
            break
        r = nr
    assert len(got) == 10
    ordered = sorted(r, key=lambda x: (-r[x], x))
    for row in got.itertuples():
        assert row.pagerank == pytest.approx(r[row.route], rel=0.01)
        assert r[row.route] == pytest.approx(r[ordered[row.rank - 1]], rel=0.01)
