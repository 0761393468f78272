"""Reference SQL (DuckDB dialect) for the wage and vote analyses."""

COUNTY_FEATURES_BUILD_SQL = """
WITH w AS (
  SELECT TRY_CAST(trim(area_fips) AS INTEGER) AS fips,
         TRY_CAST(trim(avg_wkly_wage) AS DOUBLE) AS avg_wkly_wage,
         TRY_CAST(trim(month1_emplvl) AS DOUBLE) AS month1_emplvl,
         TRY_CAST(trim(month2_emplvl) AS DOUBLE) AS month2_emplvl,
         TRY_CAST(trim(month3_emplvl) AS DOUBLE) AS month3_emplvl,
         TRY_CAST(trim(qtrly_contributions) AS DOUBLE) AS qtrly_contributions,
         TRY_CAST(trim(lq_qtrly_estabs) AS DOUBLE) AS lq_qtrly_estabs
  FROM county_wages WHERE agglvl_code = '70' AND qtr = '1'),
pf AS (SELECT fips, avg(avg_wkly_wage) AS avg_wkly_wage, avg(month1_emplvl) AS month1_emplvl,
              avg(month2_emplvl) AS month2_emplvl, avg(month3_emplvl) AS month3_emplvl,
              avg(qtrly_contributions) AS qtrly_contributions, avg(lq_qtrly_estabs) AS lq_qtrly_estabs
       FROM w WHERE fips IS NOT NULL GROUP BY fips),
v AS (SELECT CAST(combined_fips AS INTEGER) AS fips, per_dem FROM (
        SELECT *, row_number() OVER (PARTITION BY combined_fips ORDER BY per_dem DESC) AS rn
        FROM county_votes WHERE state_abbr <> 'AK') WHERE rn = 1)
SELECT pf.fips, avg_wkly_wage, month1_emplvl, month2_emplvl, month3_emplvl, qtrly_contributions,
       lq_qtrly_estabs, v.per_dem
FROM pf JOIN v USING (fips)
"""

WAGE_RECORD_COUNTS_SQL = """
SELECT count(CASE WHEN TRY_CAST(trim(agglvl_code) AS INTEGER) BETWEEN 70 AND 78 THEN 1 END) AS level_rows,
       count(CASE WHEN area_fips = '01001' THEN 1 END) AS area_rows
FROM county_wages
"""

WAGE_TOP_INDUSTRIES_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, industry_code) AS INTEGER) AS rank,
       industry_code, count(*) AS rows
FROM county_wages GROUP BY industry_code
ORDER BY rows DESC, industry_code LIMIT 10
"""

WAGE_TOP_INDUSTRIES_BY_WAGES_SQL = """
WITH s AS (SELECT industry_code, CAST(sum(TRY_CAST(trim(total_qtrly_wages) AS BIGINT)) AS BIGINT) AS total_wages
           FROM county_wages WHERE agglvl_code = '78' GROUP BY industry_code)
SELECT CAST(row_number() OVER (ORDER BY total_wages DESC, industry_code) AS INTEGER) AS rank,
       industry_code, total_wages
FROM s WHERE total_wages IS NOT NULL
ORDER BY total_wages DESC, industry_code LIMIT 10
"""

COUNTY_PROFILE_BUILD_SQL = """
WITH l AS (SELECT trim(series_id) AS sid,
                  CASE WHEN count(value) = count(*) AND min(value) = max(value) THEN min(value) END AS value
           FROM labor_obs WHERE year = 2016 AND period = 'M13' AND trim(series_id) SIMILAR TO 'LAUCN[0-9]{5}0{8}[0-9]{2}'
           GROUP BY ALL),
work AS (SELECT CAST(substr(sid, 6, 5) AS INTEGER) AS fips, max(value) FILTER (sid LIKE '%03') AS unemployment_rate,
                max(value) FILTER (sid LIKE '%06') AS labor_force FROM l GROUP BY ALL),
pay AS (SELECT CAST(area_fips AS INTEGER) AS fips, avg(TRY_CAST(trim(avg_wkly_wage) AS DOUBLE)) AS avg_wkly_wage
        FROM (SELECT DISTINCT * FROM county_wages) WHERE agglvl_code = '70' AND year = '2016'
          AND disclosure_code IS DISTINCT FROM 'N' AND area_fips SIMILAR TO '[0-9]{5}' GROUP BY ALL),
share AS (SELECT CAST(combined_fips AS INTEGER) AS fips,
                 CASE WHEN sum(total_votes) <> 0 THEN sum(votes_dem) / sum(total_votes) END AS per_dem
          FROM (SELECT DISTINCT * FROM county_votes) WHERE state_abbr IS DISTINCT FROM 'AK' GROUP BY ALL)
SELECT fips, unemployment_rate, labor_force, avg_wkly_wage, per_dem
FROM work FULL JOIN pay USING (fips) FULL JOIN share USING (fips)
"""
