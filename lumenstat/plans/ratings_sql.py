r"""Reference SQL (DuckDB dialect) for the ratings analyses.

The block structure is resolved with a window over each whole file, which is
fine for checking results on small tables."""

_RATINGS = r"""
t AS (SELECT file_name, line_no, line, regexp_replace(line, '^[ \r]+|[ \r]+$', '', 'g') AS txt FROM rating_lines),
h AS (SELECT *, CASE WHEN regexp_matches(txt, '^[0-9]+:$') THEN TRY_CAST(rtrim(txt, ':') AS BIGINT) END AS hdr FROM t),
c AS (SELECT *, last_value(hdr IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS movie_id FROM h),
p AS (SELECT file_name, line_no, movie_id,
             TRY_CAST(regexp_extract(txt, '^([0-9]+),([0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS BIGINT) AS user_id,
             TRY_CAST(regexp_extract(txt, '^([0-9]+),([0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2})$', 2) AS INTEGER) AS rating,
             TRY_CAST(regexp_extract(txt, '^([0-9]+),([0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2})$', 3) AS DATE) AS rating_date
      FROM c WHERE hdr IS NULL AND NOT regexp_matches(txt, '^[0-9]+:$')),
r AS (SELECT * FROM p WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
                        AND rating_date IS NOT NULL)"""

RATINGS_BLOCK_PARSE_SQL = "WITH " + _RATINGS + """
SELECT movie_id, user_id, rating, rating_date FROM r
"""

RATINGS_CAPPED_REWRITE_SQL = "WITH " + _RATINGS + """
SELECT file_name, line_no, movie_id, user_id, rating, rating_date FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos FROM r) WHERE pos <= 500
"""

RATINGS_USER_PROFILE_SQL = "WITH " + _RATINGS + """,
d AS (SELECT DISTINCT movie_id, user_id, rating, rating_date FROM r)
SELECT min(user_id) AS min_user, max(user_id) AS max_user, count(DISTINCT user_id) AS users,
       count(CASE WHEN user_id = 1 AND rating = 5 THEN 1 END) AS five_star
FROM d
"""

RATINGS_MOST_RATED_SQL = "WITH " + _RATINGS + """,
d AS (SELECT DISTINCT movie_id, user_id, rating, rating_date FROM r),
per AS (SELECT movie_id, count(*) AS n_all, count(CASE WHEN rating = 5 THEN 1 END) AS n_five FROM d GROUP BY movie_id),
best AS (
  (SELECT 'all' AS measure, movie_id, n_all AS ratings FROM per ORDER BY n_all DESC, movie_id LIMIT 1)
  UNION ALL
  (SELECT 'five', movie_id, n_five FROM per WHERE n_five > 0 ORDER BY n_five DESC, movie_id LIMIT 1))
SELECT b.measure, b.movie_id, b.ratings, m.title FROM best b LEFT JOIN movie_titles m USING (movie_id)
"""

RATINGS_MOVIE_STATS_SQL = "WITH " + _RATINGS + """,
d AS (SELECT DISTINCT movie_id, user_id, rating, rating_date FROM r)
SELECT d.movie_id, m.title, CASE WHEN m.release_year <> -1 THEN m.release_year END AS release_year,
       count(*) AS ratings, avg(d.rating) AS mean_rating, min(d.rating_date) AS min_date,
       max(d.rating_date) AS max_date, count(CASE WHEN d.rating = 5 THEN 1 END) AS five_star
FROM d LEFT JOIN movie_titles m USING (movie_id)
GROUP BY d.movie_id, m.title, m.release_year
"""

RATINGS_USER_ACTIVITY_SQL = "WITH " + _RATINGS + """,
d AS (SELECT DISTINCT movie_id, user_id, rating, rating_date FROM r)
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, min(rating_date) AS first_date,
       max(rating_date) AS last_date, avg(rating) AS mean_rating,
       avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share
FROM d GROUP BY user_id
"""

RATINGS_SIMILAR_MOVIES_SQL = "WITH " + _RATINGS + """,
latest AS (SELECT user_id, movie_id, rating FROM r
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_date DESC, rating DESC) = 1),
fans AS (SELECT user_id, movie_id FROM latest WHERE rating = 5),
n AS (SELECT movie_id, count(*) AS n FROM fans GROUP BY movie_id),
s AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared
      FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
j AS (SELECT s.*, shared / (na.n + nb.n - shared) AS similarity
      FROM s JOIN n na ON na.movie_id = s.movie_id JOIN n nb ON nb.movie_id = s.similar_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank FROM j)
SELECT k.movie_id, rank, similar_id, shared, similarity, (SELECT min(title) FROM movie_titles t WHERE t.movie_id = similar_id) AS title
FROM k WHERE rank <= 5
"""
