r"""Reference SQL (DuckDB dialect) for the citation term analyses.

DuckDB has no XML reader, so these statements pull ``DescriptorName`` elements
out with regular expressions and decodes the five predefined XML entities;
that suffices for well-formed records."""

_TERMS = r"""
rec AS (SELECT TRY_CAST(regexp_extract(record_xml, '<PMID[^>]*>\s*([0-9]+)\s*</PMID>', 1) AS BIGINT) AS pmid,
               unnest(regexp_extract_all(record_xml, '<DescriptorName[^>]*>[^<]*</DescriptorName>')) AS m
        FROM citation_records),
raw AS (SELECT pmid,
               regexp_replace(replace(replace(replace(replace(replace(regexp_extract(m, '>([^<]*)<', 1),
                 '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS term,
               regexp_matches(m, 'MajorTopicYN="Y"') AS major
        FROM rec WHERE pmid IS NOT NULL),
terms AS (SELECT DISTINCT pmid, term, major FROM raw WHERE length(term) > 0),
members AS (SELECT DISTINCT 'all' AS mode, pmid, term FROM terms
            UNION ALL
            SELECT DISTINCT 'major' AS mode, pmid, term FROM terms WHERE major),
edges AS (SELECT a.mode, a.term AS src, b.term AS dst, count(*) AS citations
          FROM members a JOIN members b ON a.mode = b.mode AND a.pmid = b.pmid AND a.term < b.term
          GROUP BY ALL)"""

CITATION_TERMS_EXTRACT_SQL = "WITH " + _TERMS + """
SELECT pmid, term, major FROM terms
"""

CITATION_TOP_TERMS_SQL = "WITH " + _TERMS + """,
per AS (SELECT mode, term, count(*) AS citations FROM members GROUP BY ALL),
ranked AS (SELECT mode, CAST(row_number() OVER (PARTITION BY mode ORDER BY citations DESC, term) AS INTEGER) AS rank,
                  term, citations FROM per)
SELECT mode, rank, term, citations FROM ranked WHERE rank <= 10
"""

TERM_COOCCURRENCE_EDGES_SQL = "WITH " + _TERMS + """
SELECT mode, src, dst, citations FROM edges
"""

TERM_GRAPH_PAIR_COUNTS_SQL = "WITH " + _TERMS + """,
v AS (SELECT mode, count(DISTINCT term) AS vertices FROM members GROUP BY mode),
e AS (SELECT mode, count(*) AS edges FROM edges GROUP BY mode)
SELECT v.mode, v.vertices, CAST(v.vertices * (v.vertices - 1) / 2 AS BIGINT) AS possible_pairs,
       coalesce(e.edges, 0) AS edges
FROM v LEFT JOIN e USING (mode)
"""

TERM_DEGREES_SQL = "WITH " + _TERMS + """,
ends AS (SELECT mode, src AS term FROM edges UNION ALL SELECT mode, dst FROM edges)
SELECT mode, term, count(*) AS degree FROM ends GROUP BY ALL
"""

TERM_DEGREE_HISTOGRAM_SQL = "WITH " + _TERMS + """,
ends AS (SELECT mode, src AS term FROM edges UNION ALL SELECT mode, dst FROM edges),
deg AS (SELECT mode, term, count(*) AS degree FROM ends GROUP BY ALL),
b AS (SELECT mode, CAST(degree // 10 AS INTEGER) AS bin FROM deg),
axis AS (SELECT mode, CAST(unnest(range(0, max(bin) + 1)) AS INTEGER) AS bin FROM b GROUP BY mode)
SELECT a.mode, a.bin, CAST(a.bin * 10 AS BIGINT) AS lo, CAST(a.bin * 10 + 10 AS BIGINT) AS hi, count(b.bin) AS terms
FROM axis a LEFT JOIN b ON a.mode = b.mode AND a.bin = b.bin
GROUP BY a.mode, a.bin
"""

TERM_VOCABULARY_IDS_SQL = "WITH " + _TERMS + """
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT term FROM terms)
"""

TERM_TRENDS_SQL = "WITH " + _TERMS + r""",
dates AS (SELECT TRY_CAST(regexp_extract(record_xml, '<PMID[^>]*>\s*([0-9]+)\s*</PMID>', 1) AS BIGINT) AS pmid,
                 regexp_extract(record_xml, '<DateCreated>(.*?)</DateCreated>', 1, 's') AS d FROM citation_records),
years AS (SELECT pmid, min(year(TRY_CAST(concat_ws('-', regexp_extract(d, '<Year>\s*(\d+)', 1), regexp_extract(d, '<Month>\s*(\d+)', 1),
                                                   regexp_extract(d, '<Day>\s*(\d+)', 1)) AS DATE))) AS year
          FROM dates WHERE pmid IS NOT NULL GROUP BY pmid HAVING year IS NOT NULL),
per_year AS (SELECT year, count(*) AS n FROM years GROUP BY year),
counts AS (SELECT term, year, count(*) AS n FROM (SELECT DISTINCT pmid, term FROM terms) JOIN years USING (pmid) GROUP BY ALL),
grid AS (SELECT t.term, y.year, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / y.n AS share
         FROM (SELECT DISTINCT term FROM counts) t CROSS JOIN per_year y LEFT JOIN counts c ON c.term = t.term AND c.year = y.year)
SELECT term, CAST(sum(n) AS BIGINT) AS citations, CAST(min(year) FILTER (n > 0) AS INTEGER) AS first_year,
       CAST(max(year) FILTER (n > 0) AS INTEGER) AS last_year, CAST(arg_max(year, (share, -year)) AS INTEGER) AS peak_year,
       CASE WHEN count(*) > 1 THEN regr_slope(share, year) END AS slope
FROM grid GROUP BY term
"""
