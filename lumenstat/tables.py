"""Explicit schemas of the raw tables and a loader.

Every job reads its inputs through :func:`load`, which applies the declared
schema instead of trusting whatever the files claim, so a renamed or retyped
column fails at planning time rather than deep inside a job.  Parquet scans
keep projection and filter pushdown: only the columns a job touches are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # weather
    "station_lines": _schema(("line", S)),
    "weather_obs": _schema(
        ("station", S), ("obs_date", I), ("element", S), ("value", I), ("mflag", S),
        ("qflag", S), ("sflag", S), ("obs_time", S), ("file_year", I),
    ),
    # labor, places, wages, votes
    "labor_series": _schema(
        ("series_id", S), ("area_type_code", S), ("area_code", S), ("measure_code", S),
        ("seasonal", S), ("srd_code", S), ("series_title", S),
    ),
    "labor_obs": _schema(("series_id", S), ("year", I), ("period", S), ("value", D), ("footnote_codes", S)),
    "zip_places": _schema(("zip", S), ("lat", D), ("lon", D), ("city", S), ("state", S), ("county", S)),
    "county_wages": _schema(*[(c, S) for c in (
        "area_fips", "own_code", "industry_code", "agglvl_code", "size_code", "year", "qtr",
        "disclosure_code", "qtrly_estabs", "month1_emplvl", "month2_emplvl", "month3_emplvl",
        "total_qtrly_wages", "taxable_qtrly_wages", "qtrly_contributions", "avg_wkly_wage",
        "lq_qtrly_estabs")]),
    "county_votes": _schema(
        ("combined_fips", L), ("votes_dem", D), ("votes_gop", D), ("total_votes", D), ("per_dem", D),
        ("per_gop", D), ("diff", S), ("per_point_diff", S), ("state_abbr", S), ("county_name", S),
    ),
    # ratings
    "movie_titles": _schema(("movie_id", L), ("release_year", I), ("title", S)),
    "rating_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
    # citations
    "citation_records": _schema(("file_name", S), ("record_no", L), ("record_xml", S)),
    # climbing
    "climbers": _schema(
        ("id", L), ("first_name", S), ("last_name", S), ("city", S), ("country", S), ("sex", I),
        ("height", I), ("weight", I), ("started", I), ("occupation", S), ("sponsor1", S),
        ("birth_date", T.DateType()), ("deactivated", B), ("anonymous", B),
    ),
    "climb_ascents": _schema(
        ("id", L), ("user_id", L), ("grade_id", I), ("notes", S), ("method_id", I), ("climb_type", I),
        ("total_score", I), ("date", L), ("year", I), ("rec_date", T.TimestampNTZType()), ("name", S),
        ("crag_id", L), ("crag", S), ("country", S), ("comment", S), ("rating", I), ("repeat", B),
        ("chipped", B),
    ),
    # shared star-schema tables
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S)),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", S),
    ),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
        ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S), ("l_linestatus", S),
        ("l_shipdate", T.TimestampNTZType()),
    ),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
