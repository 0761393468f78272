"""Reference SQL (DuckDB dialect) for the labor analyses."""

_DEC = """
dec AS (
  SELECT DISTINCT trim(series_id) AS series_id, year, period, value, footnote_codes FROM labor_obs),
d AS (
  SELECT *, substr(series_id, 6, 2) AS state, substr(series_id, 1, 18) AS area_key,
         substr(series_id, 19, 2) AS measure FROM dec)"""

_PAIRS = """
pairs AS (
  SELECT r.state, r.series_id AS rate_series_id, r.year, r.period, r.value AS rate, f.value AS labor_force
  FROM d r JOIN d f ON r.area_key = f.area_key AND r.year = f.year AND r.period = f.period
  WHERE r.measure = '03' AND f.measure = '06' AND r.value IS NOT NULL AND f.value IS NOT NULL)"""

LABOR_INGEST_SQL = f"""
WITH {_DEC},
keyed AS (SELECT series_id, year, period, min(value) AS value, min(footnote_codes) AS footnote_codes
          FROM dec GROUP BY ALL
          HAVING count(*) = 1)
SELECT k.series_id, substr(k.series_id, 6, 2) AS state_code, s.area_code, s.area_type_code, s.measure_code,
       k.year, k.period, k.value, k.footnote_codes
FROM keyed k JOIN labor_series s ON trim(s.series_id) = k.series_id
"""

LABOR_SERIES_COUNT_SQL = "SELECT count(DISTINCT trim(series_id)) AS series FROM labor_obs"

LABOR_PEAK_LEVEL_SQL = """
SELECT trim(series_id) AS series_id, year, period, value FROM labor_obs
WHERE substr(trim(series_id), 19, 2) = '04' AND value IS NOT NULL
ORDER BY value DESC, trim(series_id), year, period LIMIT 1
"""

LABOR_AREA_TYPE_COUNT_SQL = f"""
WITH {_DEC}
SELECT count(*) AS observations, count(DISTINCT s.area_code) AS areas
FROM dec JOIN labor_series s ON trim(s.series_id) = dec.series_id
WHERE s.area_type_code = 'G'
"""

LABOR_MEAN_RATE_SQL = f"""
WITH {_DEC}
SELECT period, count(*) AS observations, avg(value) AS mean_rate FROM d
WHERE state = '35' AND year = 2017 AND measure = '03' AND value IS NOT NULL
GROUP BY ROLLUP (period)
"""

LABOR_WEIGHTED_RATE_SQL = f"""
WITH {_DEC}, {_PAIRS}
SELECT state, count(*) AS pairs,
       CASE WHEN sum(labor_force) <> 0 THEN sum(rate * labor_force) / sum(labor_force) END AS weighted_rate
FROM pairs WHERE year = 2017 GROUP BY state
"""

LABOR_PEAK_RATE_SAME_PERIOD_SQL = f"""
WITH {_DEC}, {_PAIRS}
SELECT rate_series_id AS series_id, year, period, rate, labor_force FROM pairs
WHERE state = '48' AND labor_force >= 10000
ORDER BY rate DESC, rate_series_id, year, period LIMIT 1
"""

LABOR_PEAK_RATE_ANY_PERIOD_SQL = f"""
WITH {_DEC}
SELECT series_id, year, period, value AS rate FROM d
WHERE measure = '03' AND value IS NOT NULL
  AND area_key IN (SELECT area_key FROM d WHERE measure = '06' AND value > 10000)
ORDER BY value DESC, series_id, year, period LIMIT 1
"""

LABOR_STATE_MOST_SERIES_SQL = """
SELECT srd_code, count(*) AS series FROM labor_series GROUP BY srd_code ORDER BY series DESC, srd_code LIMIT 1
"""

COUNTY_CENTROIDS_SQL = """
SELECT county, state, count(*) AS zips, avg(lat) AS lat, avg(lon) AS lon FROM zip_places GROUP BY county, state
"""

LABOR_COUNTY_RATE_MAP_SQL = f"""
WITH {_DEC},
series AS (
  SELECT trim(series_id) AS series_id,
         regexp_replace(regexp_extract(series_title, '^[^:]+: (.+), ([A-Z]{{2}}) \\(U\\)$', 1),
                        ' (County|Parish|Borough|Municipio)$', '') AS county,
         regexp_extract(series_title, '^[^:]+: (.+), ([A-Z]{{2}}) \\(U\\)$', 2) AS state
  FROM labor_series
  WHERE area_type_code = 'F' AND regexp_matches(series_title, '^[^:]+: (.+), ([A-Z]{{2}}) \\(U\\)$')),
cent AS (SELECT county, state, avg(lat) AS lat, avg(lon) AS lon FROM zip_places GROUP BY county, state)
SELECT d.series_id, d.year, d.period, s.county, s.state, d.value AS rate, c.lat, c.lon
FROM d JOIN series s USING (series_id) JOIN cent c ON c.county = s.county AND c.state = s.state
WHERE d.measure = '03' AND d.value IS NOT NULL AND d.year IN (1990, 2000, 2010, 2017)
  AND d.state NOT IN ('02', '15', '72') AND c.lat IS NOT NULL AND c.lon IS NOT NULL
"""

LABOR_STATE_RATE_TREND_SQL = f"""
WITH {_DEC}, {_PAIRS},
y AS (SELECT state, year, count(*) AS pairs,
             CASE WHEN sum(labor_force) <> 0 THEN sum(rate * labor_force) / sum(labor_force) END AS weighted_rate
      FROM pairs GROUP BY state, year)
SELECT state, year, pairs, weighted_rate,
       weighted_rate - lag(weighted_rate) OVER (PARTITION BY state ORDER BY year) AS change
FROM y
"""

LABOR_AREA_PERIOD_WIDE_SQL = """
WITH v AS (SELECT trim(series_id) AS sid, year, period,
                  CASE WHEN count(value) = count(*) AND min(value) = max(value) THEN min(value) END AS value
           FROM labor_obs GROUP BY ALL),
w AS (SELECT substr(sid, 1, 18) AS area_key, year, period, substr(sid, 6, 2) AS state_code,
             max(value) FILTER (substr(sid, 19, 2) = '03') AS rate,
             max(value) FILTER (substr(sid, 19, 2) = '04') AS unemployed,
             max(value) FILTER (substr(sid, 19, 2) = '05') AS employed,
             max(value) FILTER (substr(sid, 19, 2) = '06') AS labor_force
      FROM v GROUP BY ALL)
SELECT *, CASE WHEN labor_force <> 0 THEN 100 * unemployed / labor_force END AS computed_rate,
       unemployed + employed = labor_force AS adds_up
FROM w
"""
