"""Reference SQL (DuckDB dialect) for the weather analyses, over tables
registered as views under their own names.  Tests run these next to the
Spark jobs and compare the rows."""

# clean observations and parsed stations, shared by the statements below
_CLEAN = """
clean AS (
  SELECT station, CAST(strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS obs_date,
         obs_date AS obs_day, CAST(obs_date // 10000 AS INTEGER) AS year, element, value,
         mflag, sflag, obs_time, file_year
  FROM (SELECT *, row_number() OVER (PARTITION BY station, obs_date, element
               ORDER BY file_year DESC, value DESC, mflag DESC NULLS LAST, sflag DESC NULLS LAST,
                        obs_time DESC NULLS LAST) AS rn
        FROM weather_obs WHERE value <> -9999 AND qflag IS NULL AND value IS NOT NULL)
  WHERE rn = 1)"""

_STATIONS = """
stations AS (
  SELECT NULLIF(trim(substr(line, 1, 11)), '') AS station,
         TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS lat,
         TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS lon,
         NULLIF(TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE), -999.9) AS elev,
         NULLIF(trim(substr(line, 39, 2)), '') AS state,
         NULLIF(trim(substr(line, 42, 30)), '') AS name
  FROM station_lines)"""

WEATHER_INGEST_DAILY_SQL = f"""
WITH {_CLEAN}
SELECT station, obs_date, year, element, value, mflag, sflag, obs_time, file_year FROM clean
"""

STATION_CATALOG_PARSE_SQL = f"""
WITH {_STATIONS}
SELECT station, lat, lon, elev, state, name,
       CASE WHEN length(station) >= 2 THEN substr(station, 1, 2) END AS country
FROM stations
"""

WEATHER_DAILY_WIDE_SQL = f"""
WITH {_CLEAN}
SELECT station, obs_date,
       max(CASE WHEN element = 'TMAX' THEN value END) / 10.0 AS tmax_c,
       max(CASE WHEN element = 'TMIN' THEN value END) / 10.0 AS tmin_c,
       max(CASE WHEN element = 'PRCP' THEN value END) / 10.0 AS prcp_mm,
       (count(CASE WHEN element = 'TMAX' THEN 1 END) > 0 AND count(CASE WHEN element = 'TMIN' THEN 1 END) > 0
        AND count(CASE WHEN element = 'PRCP' THEN 1 END) > 0) AS complete
FROM clean WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY station, obs_date
"""

WX_ELEMENT_COVERAGE_SQL = """
WITH tagged AS (
  SELECT station, obs_date, element, file_year,
         (value = -9999 OR qflag IS NOT NULL OR value IS NULL) AS bad
  FROM weather_obs),
per_key AS (
  SELECT station, obs_date, element,
         max(CASE WHEN NOT bad THEN file_year END) AS kept_file_year,
         count(CASE WHEN bad THEN 1 END) AS nbad
  FROM tagged GROUP BY ALL)
SELECT CAST(obs_date // 10000 AS INTEGER) AS year, element,
       count(DISTINCT CASE WHEN kept_file_year IS NOT NULL THEN station END) AS stations,
       count(kept_file_year) AS clean_rows,
       CAST(sum(nbad) AS BIGINT) AS bad_rows,
       count(CASE WHEN kept_file_year > obs_date // 10000 THEN 1 END) AS late_rows
FROM per_key GROUP BY 1, 2
"""

WX_STATION_COUNT_SQL = f"""
WITH {_STATIONS}
SELECT count(DISTINCT station) AS stations,
       count(DISTINCT CASE WHEN contains(name, 'SAN') THEN station END) AS matching
FROM stations WHERE state = 'TX'
"""

WX_REPORTING_STATIONS_SQL = f"""
WITH {_STATIONS},
st AS (SELECT DISTINCT station FROM stations WHERE state = 'TX'),
good AS (SELECT station, element FROM weather_obs
         WHERE value <> -9999 AND qflag IS NULL AND obs_date BETWEEN 20170101 AND 20171231)
SELECT (SELECT count(*) FROM st) AS state_stations,
       (SELECT count(*) FROM st WHERE station IN (SELECT station FROM good)) AS reporting,
       (SELECT count(*) FROM st WHERE station IN (SELECT station FROM good WHERE element = 'TMAX')) AS reporting_element
"""

WX_HOTTEST_READING_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
best AS (SELECT station, obs_date, value FROM clean WHERE element = 'TMAX' AND year = 2017
         ORDER BY value DESC, station ASC, obs_date ASC LIMIT 1)
SELECT b.station, (SELECT min(name) FROM stations s WHERE s.station = b.station) AS name,
       b.obs_date, b.value / 10.0 AS tmax_c
FROM best b
"""

WX_SILENT_STATIONS_SQL = f"""
WITH {_STATIONS}
SELECT DISTINCT station FROM stations
WHERE station IS NOT NULL AND station NOT IN (
  SELECT station FROM weather_obs
  WHERE value <> -9999 AND qflag IS NULL AND obs_date BETWEEN 20170101 AND 20171231)
"""

WX_MAX_RAINFALL_SQL = f"""
WITH {_CLEAN}, {_STATIONS}
SELECT station, obs_date, value / 10.0 AS prcp_mm FROM clean
WHERE element = 'PRCP' AND year = 2017 AND station IN (SELECT station FROM stations WHERE state = 'TX')
ORDER BY value DESC, station, obs_date LIMIT 1
"""

WX_LARGEST_RISE_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
t AS (SELECT station, obs_date, value,
             lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS prev_date,
             lag(value) OVER (PARTITION BY station ORDER BY obs_date) AS prev_value
      FROM clean WHERE element = 'TMAX' AND year = 2017
        AND station IN (SELECT station FROM stations WHERE state = 'TX'))
SELECT station, prev_date, obs_date, (value - prev_value) / 10.0 AS rise_c FROM t
WHERE prev_date IS NOT NULL
ORDER BY value - prev_value DESC, station, obs_date LIMIT 1
"""

WX_TEMP_RAIN_CORR_SQL = f"""
WITH {_CLEAN},
d AS (SELECT station, obs_date,
             max(CASE WHEN element = 'TMAX' THEN value END) AS t,
             max(CASE WHEN element = 'PRCP' THEN value END) AS p
      FROM clean WHERE element IN ('TMAX', 'PRCP') GROUP BY ALL)
SELECT station, count(*) AS days,
       CASE WHEN stddev_pop(t) > 0 AND stddev_pop(p) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(t, p) / (stddev_pop(t) * stddev_pop(p)))) END AS r
FROM d WHERE t IS NOT NULL AND p IS NOT NULL
GROUP BY station HAVING count(*) >= 2
"""

WX_STATION_SERIES_SQL = f"""
WITH {_CLEAN}, {_STATIONS}
SELECT station, obs_date, CAST(dayofyear(obs_date) AS INTEGER) AS day_of_year, value / 10.0 AS tmax_c
FROM clean WHERE element = 'TMAX' AND year = 2017
  AND station IN (SELECT station FROM stations WHERE state = 'TX')
"""

WX_LARGEST_DAILY_RANGE_SQL = f"""
WITH {_CLEAN},
d AS (SELECT station, obs_date,
             max(CASE WHEN element = 'TMAX' THEN value END) AS t,
             max(CASE WHEN element = 'TMIN' THEN value END) AS n
      FROM clean WHERE element IN ('TMAX', 'TMIN') AND year = 2017 GROUP BY ALL)
SELECT station, obs_date, abs(t - n) / 10.0 AS range_c FROM d
WHERE t IS NOT NULL AND n IS NOT NULL
ORDER BY abs(t - n) DESC, station, obs_date LIMIT 1
"""

WX_LARGEST_STATION_RANGE_SQL = f"""
WITH {_CLEAN}
SELECT station, min(value) / 10.0 AS min_c, max(value) / 10.0 AS max_c, (max(value) - min(value)) / 10.0 AS range_c
FROM clean WHERE element IN ('TMAX', 'TMIN') AND year = 2017
GROUP BY station ORDER BY max(value) - min(value) DESC, station LIMIT 1
"""

WX_COUNTRY_STDDEV_SQL = f"""
WITH {_CLEAN}
SELECT element, count(*) AS readings, avg(value / 10.0) AS mean_c, stddev_pop(value / 10.0) AS stddev_c
FROM clean WHERE element IN ('TMAX', 'TMIN') AND year = 2017 AND substr(station, 1, 2) = 'US'
GROUP BY element
"""

_BANDED = """
banded AS (
  SELECT c.*, CASE WHEN s.lat < 35 THEN 'low' WHEN s.lat > 35 AND s.lat < 42 THEN 'mid'
                   WHEN s.lat > 42 THEN 'high' END AS band
  FROM src c JOIN (SELECT station, min(lat) AS lat FROM stations GROUP BY station) s USING (station)
  WHERE substr(c.station, 1, 2) = 'US')"""

WX_BAND_STDDEV_HIGH_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
src AS (SELECT * FROM clean WHERE element = 'TMAX' AND year = 2017), {_BANDED}
SELECT band, count(*) AS readings, stddev_pop(value / 10.0) AS stddev_c
FROM banded WHERE band IS NOT NULL GROUP BY band
"""

WX_BAND_STDDEV_MEAN_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
src AS (SELECT station, obs_date,
               max(CASE WHEN element = 'TMAX' THEN value END) AS t,
               max(CASE WHEN element = 'TMIN' THEN value END) AS n
        FROM clean WHERE element IN ('TMAX', 'TMIN') AND year = 2017 GROUP BY ALL
        HAVING t IS NOT NULL AND n IS NOT NULL), {_BANDED}
SELECT band, count(*) AS days, stddev_pop((t + n) / 20.0) AS stddev_c
FROM banded WHERE band IS NOT NULL GROUP BY band
"""

WX_BAND_HISTOGRAM_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
src AS (SELECT * FROM clean WHERE element = 'TMAX' AND year = 2017), {_BANDED},
binned AS (SELECT band, CASE WHEN value = 500 THEN 499 ELSE CAST(floor(value) AS INTEGER) END AS bin
           FROM banded WHERE band IS NOT NULL AND value BETWEEN 0 AND 500),
axis AS (SELECT b.band, CAST(i.bin AS INTEGER) AS bin
         FROM (VALUES ('low'), ('mid'), ('high')) b(band), range(500) i(bin))
SELECT a.band, a.bin, a.bin / 10.0 AS lo_c, (a.bin + 1) / 10.0 AS hi_c,
       count(x.bin) AS readings
FROM axis a LEFT JOIN binned x ON a.band = x.band AND a.bin = x.bin
GROUP BY a.band, a.bin
"""

WX_STATION_MEAN_MAP_SQL = f"""
WITH {_CLEAN}, {_STATIONS}
SELECT c.station, s.lat, s.lon, count(*) AS readings, avg(c.value) / 10.0 AS mean_tmax_c
FROM clean c JOIN (SELECT station, min(lat) AS lat, min(lon) AS lon FROM stations GROUP BY station) s USING (station)
WHERE c.element = 'TMAX' AND c.year = 2017
GROUP BY c.station, s.lat, s.lon
"""

WX_COMMON_STATIONS_SQL = """
WITH good AS (SELECT station, obs_date // 10000 AS year FROM weather_obs WHERE value <> -9999 AND qflag IS NULL)
SELECT count(*) AS stations FROM (
  SELECT station FROM good WHERE year = 1990 INTERSECT SELECT station FROM good WHERE year = 2017)
"""

WX_YEARLY_MEAN_SQL = f"""
WITH {_CLEAN}
SELECT year, count(*) AS readings, avg(value) / 10.0 AS mean_c
FROM clean WHERE element IN ('TMAX', 'TMIN') GROUP BY year
"""

WX_YEARLY_MEAN_PANEL_SQL = f"""
WITH {_CLEAN},
years AS (SELECT CAST(y AS INTEGER) AS year FROM range(1990, 2017, 2) r(y)),
temps AS (SELECT * FROM clean WHERE element IN ('TMAX', 'TMIN') AND year IN (SELECT year FROM years)),
panel AS (SELECT station FROM temps GROUP BY station HAVING count(DISTINCT year) = (SELECT count(*) FROM years)),
per AS (SELECT year, count(*) AS readings, sum(value) AS total FROM temps
        WHERE station IN (SELECT station FROM panel) GROUP BY year)
SELECT y.year, (SELECT count(*) FROM panel) AS stations, coalesce(p.readings, 0) AS readings,
       p.total / p.readings / 10.0 AS mean_c
FROM years y LEFT JOIN per p USING (year)
"""

WX_EXTREME_DAYS_SQL = f"""
WITH {_CLEAN},
t AS (SELECT station, obs_date, value, row_number() OVER (PARTITION BY station ORDER BY value DESC, obs_date) AS rn
      FROM clean WHERE element = 'TMAX'),
p AS (SELECT station, obs_date, value, row_number() OVER (PARTITION BY station ORDER BY value DESC, obs_date) AS rn
      FROM clean WHERE element = 'PRCP'),
s AS (SELECT DISTINCT station FROM clean WHERE element IN ('TMAX', 'PRCP'))
SELECT s.station, t.obs_date AS hottest_date, t.value / 10.0 AS tmax_c,
       p.obs_date AS wettest_date, p.value / 10.0 AS prcp_mm
FROM s LEFT JOIN t ON t.station = s.station AND t.rn = 1
       LEFT JOIN p ON p.station = s.station AND p.rn = 1
"""

WX_RAINY_DAYS_SQL = f"""
WITH {_CLEAN},
d AS (SELECT station, obs_date,
             max(CASE WHEN element = 'PRCP' THEN value END) AS p,
             max(CASE WHEN element = 'TMAX' THEN value END) AS t
      FROM clean WHERE element IN ('TMAX', 'PRCP') GROUP BY ALL)
SELECT station, count(*) AS days, count(CASE WHEN p > 10 THEN 1 END) AS rainy_days,
       count(CASE WHEN p > 10 THEN 1 END) / count(*) AS rainy_share,
       avg(CASE WHEN p >= 10 THEN t END) / 10.0 AS mean_tmax_rainy_c
FROM d WHERE p IS NOT NULL GROUP BY station
"""

WX_MONTHLY_CLIMATE_SQL = f"""
WITH {_CLEAN},
m AS (SELECT station, CAST(month(obs_date) AS INTEGER) AS month, element, value FROM clean
      WHERE element IN ('TMAX', 'PRCP')),
ranked AS (SELECT station, month, value,
                  row_number() OVER (PARTITION BY station, month ORDER BY value) - 1 AS idx,
                  count(*) OVER (PARTITION BY station, month) AS n
           FROM m WHERE element = 'PRCP'),
med AS (SELECT station, month, value AS median FROM ranked WHERE idx = n // 2)
SELECT g.station, g.month, g.t / 10.0 AS mean_tmax_c, g.p / 10.0 AS mean_prcp_mm, med.median / 10.0 AS median_prcp_mm
FROM (SELECT station, month, avg(CASE WHEN element = 'TMAX' THEN value END) AS t,
             avg(CASE WHEN element = 'PRCP' THEN value END) AS p
      FROM m GROUP BY ALL) g
LEFT JOIN med USING (station, month)
"""

WX_STATION_DATA_GAPS_SQL = f"""
WITH {_CLEAN},
g AS (SELECT station, year, element, obs_date,
             datediff('day', lag(obs_date) OVER (PARTITION BY station, year, element ORDER BY obs_date), obs_date) AS gap
      FROM clean WHERE element IN ('TMAX', 'TMIN', 'PRCP'))
SELECT station, year, element, count(*) AS readings, min(obs_date) AS first_date, max(obs_date) AS last_date,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY station, year, element
"""

WX_COUNTRY_RECORDS_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
r AS (SELECT substr(station, 1, 2) AS country, station, obs_date, value,
             CASE element WHEN 'TMAX' THEN 'hottest' WHEN 'TMIN' THEN 'coldest' ELSE 'wettest' END AS record
      FROM clean WHERE element IN ('TMAX', 'TMIN', 'PRCP')),
o AS (SELECT *, row_number() OVER (PARTITION BY country, record ORDER BY
               CASE WHEN record = 'coldest' THEN value ELSE -value END, station, obs_date) AS rn FROM r)
SELECT country, record, station, (SELECT min(name) FROM stations s WHERE s.station = o.station) AS name,
       obs_date, value / 10.0 AS value
FROM o WHERE rn = 1
"""

WX_PLACE_HISTORY_SQL = f"""
WITH {_CLEAN}, {_STATIONS},
own AS (SELECT * FROM clean WHERE station IN (SELECT station FROM stations WHERE state = 'TX' AND name LIKE '%SAN%')),
t AS (SELECT station, obs_date, year, value,
             value - lag(value) OVER (PARTITION BY station, year ORDER BY obs_date) AS rise
      FROM own WHERE element = 'TMAX'),
b AS (SELECT t.year, t.value AS tmax, p.value AS prcp FROM t JOIN own p USING (station, obs_date) WHERE p.element = 'PRCP'),
c AS (SELECT year, count(*) AS days,
             CASE WHEN stddev_pop(tmax) > 0 AND stddev_pop(prcp) > 0 THEN corr(tmax, prcp) END AS r FROM b GROUP BY year)
SELECT year, count(DISTINCT station) AS stations, max(rise) / 10.0 AS rise_c, coalesce(any_value(days), 0) AS days,
       any_value(r) AS r
FROM t LEFT JOIN c USING (year) GROUP BY year
"""

WX_SUSPECT_DAYS_SQL = f"""
WITH {_CLEAN},
d AS (SELECT station, obs_date, max(value) FILTER (element = 'TMAX') / 10.0 AS tmax_c,
             max(value) FILTER (element = 'TMIN') / 10.0 AS tmin_c
      FROM clean WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL)
SELECT *, coalesce(tmin_c > tmax_c, false) AS crossed,
       coalesce(tmax_c > 56.7 OR tmax_c < -89.2, false) OR coalesce(tmin_c > 56.7 OR tmin_c < -89.2, false) AS beyond_record
FROM d WHERE crossed OR beyond_record
"""

WX_YEARLY_ANOMALY_SQL = f"""
WITH {_CLEAN},
t AS (SELECT *, month(obs_date) AS month FROM clean WHERE element IN ('TMAX', 'TMIN')),
normals AS (SELECT station, element, month, avg(value) AS normal FROM t WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL)
SELECT year, element, count(DISTINCT station) AS stations, count(*) AS readings, avg(value - normal) / 10 AS anomaly_c
FROM t JOIN normals USING (station, element, month) GROUP BY year, element
"""

YEARLY_FILE_SUMMARY_SQL = """
SELECT file_year, count(*) AS rows, count(DISTINCT station) AS stations, min(obs_date) AS first_date,
       max(obs_date) AS last_date, count(qflag) AS failed, count(*) FILTER (value = -9999) AS missing,
       CAST(sum(value) FILTER (value <> -9999) AS BIGINT) AS value_sum
FROM weather_obs GROUP BY file_year
"""
