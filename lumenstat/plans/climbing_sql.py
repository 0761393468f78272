r"""Reference SQL (DuckDB dialect) for the climbing analyses."""

_UNIQUE = """
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY id) AS rn FROM climb_ascents) WHERE rn = 1)"""

_GROWTH = _UNIQUE + """,
g AS (SELECT user_id, count(*) AS ascents, min(grade_id) AS min_grade, max(grade_id) AS max_grade,
             min(CASE WHEN year <> 0 THEN year END) AS first_year FROM a GROUP BY user_id),
growth AS (SELECT *, CASE WHEN first_year IS NOT NULL AND first_year <> 2017
                          THEN (max_grade - min_grade) / (2017 - first_year) END AS growth FROM g)"""

ASCENT_CLEAN_LOAD_SQL = "WITH " + _UNIQUE + r"""
SELECT a.id, a.user_id, a.grade_id,
       CASE WHEN regexp_replace(a.name, '^\s+|\s+$', '', 'g') IN ('', '?') THEN NULL
            ELSE regexp_replace(a.name, '^\s+|\s+$', '', 'g') END AS route,
       a.crag_id, CASE WHEN a.year <> 0 THEN a.year END AS year,
       CAST(to_timestamp(a.date) AS DATE) AS ascent_date, c.sex,
       CASE WHEN c.height <> 0 THEN c.height END AS height,
       CASE WHEN c.weight <> 0 THEN c.weight END AS weight,
       CASE WHEN c.started <> 0 THEN c.started END AS started
FROM a LEFT JOIN climbers c ON c.id = a.user_id
"""

CLIMB_PROFILE_COMPLETENESS_SQL = """
SELECT count(*) AS users, count(birth_date) AS with_birth_date, count(CASE WHEN started <> 0 THEN 1 END) AS with_started,
       count(CASE WHEN height <> 0 THEN 1 END) AS with_height, count(CASE WHEN weight <> 0 THEN 1 END) AS with_weight
FROM climbers
"""

CLIMB_GROWTH_SQL = "WITH " + _GROWTH + """
SELECT user_id, ascents, min_grade, max_grade, first_year, growth FROM growth
"""

CLIMB_BODY_REGRESSION_SQL = "WITH " + _GROWTH + """,
j AS (SELECT g.max_grade AS best, g.growth, CAST(c.height AS DOUBLE) AS h, CAST(c.weight AS DOUBLE) AS w
      FROM growth g JOIN climbers c ON c.id = g.user_id WHERE c.height <> 0 AND c.weight <> 0),
t AS (SELECT 'best' AS target, CAST(best AS DOUBLE) AS y, h, w FROM j
      UNION ALL SELECT 'growth', growth, h, w FROM j),
m AS (SELECT target, count(*) AS n, avg(y) AS my, avg(h) AS mh, avg(w) AS mw,
             var_pop(h) AS vhh, var_pop(w) AS vww, covar_pop(h, w) AS vhw,
             covar_pop(h, y) AS vhy, covar_pop(w, y) AS vwy, var_pop(y) AS vyy
      FROM t WHERE y IS NOT NULL GROUP BY target),
s AS (SELECT *, vhh * vww - vhw * vhw AS det FROM m),
f AS (SELECT *, n >= 3 AND vhh > 0 AND vww > 0 AND det > 1e-10 * vhh * vww AS ok,
             (vww * vhy - vhw * vwy) / det AS bh, (vhh * vwy - vhw * vhy) / det AS bw FROM s)
SELECT target, n, CASE WHEN ok THEN my - bh * mh - bw * mw END AS intercept,
       CASE WHEN ok THEN bh END AS coef_height, CASE WHEN ok THEN bw END AS coef_weight,
       CASE WHEN ok THEN sqrt(greatest(vyy - (bh * vhy + bw * vwy), 0)) END AS rmse
FROM f
"""

CLIMB_ROUTE_EDGES_SQL = "WITH " + _UNIQUE + r""",
m AS (SELECT DISTINCT user_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS route FROM a),
k AS (SELECT * FROM m WHERE route NOT IN ('', '?') AND route IS NOT NULL)
SELECT x.route AS src, y.route AS dst, count(*) AS climbers
FROM k x JOIN k y ON x.user_id = y.user_id AND x.route < y.route
GROUP BY ALL
"""

CLIMB_GRADE_SUMMARY_SQL = "WITH " + _UNIQUE + """
SELECT year, climb_type, count(*) AS ascents, count(DISTINCT user_id) AS climbers, avg(grade_id) AS mean_grade,
       min(grade_id) AS min_grade, max(grade_id) AS max_grade,
       CASE WHEN count(*) >= 2 THEN stddev_samp(grade_id) END AS stddev_grade
FROM a WHERE year <> 0 GROUP BY year, climb_type
"""

DESCRIBE_COLUMNS_SQL = """
WITH c AS (SELECT CASE WHEN height <> 0 THEN height END AS height, CASE WHEN weight <> 0 THEN weight END AS weight,
                  CASE WHEN started <> 0 THEN started END AS started FROM climbers),
l AS (SELECT 'height' AS "column", CAST(height AS DOUBLE) AS v FROM c
      UNION ALL SELECT 'weight', CAST(weight AS DOUBLE) FROM c
      UNION ALL SELECT 'started', CAST(started AS DOUBLE) FROM c)
SELECT "column", count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
       min(v) AS min, max(v) AS max
FROM l GROUP BY "column"
"""

CLIMB_ROUTE_POPULARITY_SQL = "WITH " + _UNIQUE + r""",
r AS (SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS route, user_id, grade_id, year FROM a)
SELECT route, count(*) AS ascents, count(DISTINCT user_id) AS climbers, avg(grade_id) AS mean_grade,
       min(grade_id) AS min_grade, max(grade_id) AS max_grade,
       min(CASE WHEN year <> 0 THEN year END) AS first_year, max(CASE WHEN year <> 0 THEN year END) AS last_year
FROM r WHERE route NOT IN ('', '?') AND route IS NOT NULL GROUP BY route
"""

CLIMB_PROGRESS_CURVE_SQL = "WITH " + _UNIQUE + """,
span AS (SELECT user_id, min(year) AS first, max(year) AS last FROM a WHERE year <> 0 GROUP BY user_id),
active AS (SELECT user_id, first, unnest(range(0, last - first + 1)) AS experience FROM span),
best AS (SELECT t.user_id, t.experience, max(a.grade_id) AS best
         FROM active t JOIN a ON a.user_id = t.user_id AND a.year <> 0 AND a.year <= t.first + t.experience GROUP BY ALL)
SELECT CAST(b.experience AS INTEGER) AS experience, count(*) AS climbers, avg(b.best) AS mean_best,
       avg(b.best - s.best) AS mean_gain
FROM best b JOIN best s ON s.user_id = b.user_id AND s.experience = 0 GROUP BY b.experience
"""
