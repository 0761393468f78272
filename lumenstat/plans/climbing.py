"""Climbing logs: climber profiles, ascent progress, body-size regression
and the route graph linked by shared climbers.

``climb_ascents`` may repeat a row (same id, identical copy); every analysis
reads :func:`unique_ascents`.  In ``climbers``, 0 means unknown for height,
weight and start year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.dates import epoch_seconds_to_date
from lumenstat.operators.aggregate import describe_columns, top_k
from lumenstat.operators.graph import pagerank, pair_edges
from lumenstat.operators.ml import ols_two
from lumenstat.tables import load

# Route names that stand for "unknown route".
UNKNOWN_ROUTES = ("", "?")


def unique_ascents(ascents: DataFrame) -> DataFrame:
    """One row per ascent id (repeated rows are identical copies)."""
    return ascents.dropDuplicates(["id"])


def route_name(name):
    """Route key: the name without surrounding white space, case kept; an
    empty name or '?' is null."""
    r = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.when(~r.isin(*UNKNOWN_ROUTES), r)


def _ascents(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    a = load(spark, data_dir, "climb_ascents")
    return unique_ascents(a.select("id", *cols)) if cols else unique_ascents(a)


def ascent_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated ascents with a normalized route and the climber's
    profile (unknown users keep null profile fields)."""
    a = _ascents(spark, data_dir, "user_id", "grade_id", "name", "crag_id", "year", "date")
    c = load(spark, data_dir, "climbers").select(
        F.col("id").alias("user_id"), "sex",
        *[F.when(F.col(x) != 0, F.col(x)).alias(x) for x in ("height", "weight", "started")],
    )
    return a.join(c, "user_id", "left").select(
        "id", "user_id", "grade_id", route_name(F.col("name")).alias("route"), "crag_id",
        F.when(F.col("year") != 0, F.col("year")).alias("year"), epoch_seconds_to_date("date").alias("ascent_date"),
        "sex", "height", "weight", "started",
    )


def write_clean_ascents(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the cleaned ascent table."""
    ascent_clean_load(spark, data_dir).write.mode(mode).parquet(f"{out_dir}/ascents")


def climb_profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climber rows and how many carry a birth date, start year, height and
    weight."""
    c = load(spark, data_dir, "climbers")
    return c.agg(
        F.count(F.lit(1)).alias("users"),
        F.count("birth_date").alias("with_birth_date"),
        F.count_if(F.col("started") != 0).alias("with_started"),
        F.count_if(F.col("height") != 0).alias("with_height"),
        F.count_if(F.col("weight") != 0).alias("with_weight"),
    )


def growth_table(ascents: DataFrame, as_of: int = 2017) -> DataFrame:
    """Per user: ascents, min and max grade, first year other than 0, and
    growth = (max - min) / (as_of - first_year), null when undefined."""
    per = ascents.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ascents"),
        F.min("grade_id").alias("min_grade"),
        F.max("grade_id").alias("max_grade"),
        F.min(F.when(F.col("year") != 0, F.col("year"))).alias("first_year"),
    )
    span = F.lit(as_of) - F.col("first_year")
    return per.withColumn(
        "growth", F.try_divide((F.col("max_grade") - F.col("min_grade")).cast("double"), span.cast("double"))
    ).withColumn("growth", F.when(F.col("first_year").isNotNull() & (span != 0), F.col("growth")))


def climb_growth(spark: SparkSession, data_dir: str, as_of: int = 2017) -> DataFrame:
    """Grade progress per year since each climber's first logged ascent."""
    return growth_table(_ascents(spark, data_dir, "user_id", "grade_id", "year"), as_of)


def climb_body_regression(spark: SparkSession, data_dir: str, as_of: int = 2017) -> DataFrame:
    """Least squares of best grade and of growth on height and weight, over
    climbers with both known."""
    g = growth_table(_ascents(spark, data_dir, "user_id", "grade_id", "year"), as_of)
    c = load(spark, data_dir, "climbers").where((F.col("height") != 0) & (F.col("weight") != 0)).select(
        F.col("id").alias("user_id"), "height", "weight"
    )
    joined = g.join(c, "user_id").select("height", "weight", F.col("max_grade").alias("best"), "growth")
    out = None
    for target in ("best", "growth"):
        part = ols_two(joined, target, "height", "weight").select(
            F.lit(target).alias("target"), "n", "intercept", F.col("b1").alias("coef_height"),
            F.col("b2").alias("coef_weight"), "rmse",
        )
        out = part if out is None else out.unionByName(part)
    return out


def route_members(ascents: DataFrame) -> DataFrame:
    """Distinct (user_id, route) over ascents with a known route."""
    return ascents.select("user_id", route_name(F.col("name")).alias("route")).where(
        F.col("route").isNotNull()
    ).distinct()


def climb_route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes linked by the number of climbers who logged both."""
    members = route_members(_ascents(spark, data_dir, "user_id", "name"))
    return pair_edges(members, "user_id", "route").select("src", "dst", F.col("weight").alias("climbers"))


def sample_every(df: DataFrame, key: str, n: int) -> DataFrame:
    """Repeatable one-in-``n`` sample: rows whose integer ``key`` is a
    multiple of ``n``."""
    return df.where(F.pmod(F.col(key), F.lit(n)) == 0)


def climb_route_pagerank(spark: SparkSession, data_dir: str, one_in: int = 10, k: int = 10,
                         tol: float = 0.01) -> DataFrame:
    """The ``k`` most central routes of the shared-climber graph built on a
    repeatable one-in-``one_in`` sample of ascents."""
    a = sample_every(_ascents(spark, data_dir, "user_id", "name"), "id", one_in)
    members = route_members(a)
    vertices = members.select(F.col("route").alias("id")).distinct()
    edges = pair_edges(members, "user_id", "route")
    pr = pagerank(vertices, edges, weight="weight", tol=tol)
    return top_k(pr, [F.col("pagerank").desc(), "id"], k).select("rank", F.col("id").alias("route"), "pagerank")


def climb_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, climb type): ascents, climbers and grade statistics."""
    a = _ascents(spark, data_dir, "user_id", "grade_id", "year", "climb_type").where(F.col("year") != 0)
    return a.groupBy("year", "climb_type").agg(
        F.count(F.lit(1)).alias("ascents"),
        F.count_distinct("user_id").alias("climbers"),
        F.avg("grade_id").alias("mean_grade"),
        F.min("grade_id").alias("min_grade"),
        F.max("grade_id").alias("max_grade"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("grade_id")).alias("stddev_grade"),
    )


def describe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of height, weight and start
    year, 0 read as unknown."""
    c = load(spark, data_dir, "climbers").select(
        *[F.when(F.col(x) != 0, F.col(x)).alias(x) for x in ("height", "weight", "started")]
    )
    return describe_columns(c, ["height", "weight", "started"])


def climb_route_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route (names normalized, unknown names left out): ascents,
    distinct climbers, mean, lowest and highest grade, first and last year
    with a known year."""
    a = _ascents(spark, data_dir, "user_id", "grade_id", "year", "name").select(
        route_name(F.col("name")).alias("route"), "user_id", "grade_id", "year"
    ).where(F.col("route").isNotNull())
    known = F.when(F.col("year") != 0, F.col("year"))
    return a.groupBy("route").agg(
        F.count(F.lit(1)).alias("ascents"),
        F.count_distinct("user_id").alias("climbers"),
        F.avg("grade_id").alias("mean_grade"),
        F.min("grade_id").alias("min_grade"),
        F.max("grade_id").alias("max_grade"),
        F.min(known).alias("first_year"),
        F.max(known).alias("last_year"),
    )


def climb_progress_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of experience (0 in the year of the first ascent): climbers
    still active, their mean best grade so far and its mean gain since the
    first year.  Years without ascents between two with some count as active."""
    from pyspark.sql import Window

    yearly = (
        _ascents(spark, data_dir, "user_id", "grade_id", "year")
        .where(F.col("year") != 0)
        .groupBy("user_id", "year")
        .agg(F.max("grade_id").alias("grade"))
    )
    # one climber's years, at most one row each
    own = Window.partitionBy("user_id").orderBy("year")
    start = F.first("year").over(own)
    # each best holds until the year before the climber's next one with ascents
    held = yearly.select(
        F.sequence(F.col("year") - start, F.coalesce(F.lead("year").over(own) - 1, F.col("year")) - start).alias("years"),
        F.max("grade").over(own).alias("best"),
        F.first("grade").over(own).alias("first_best"),
    )
    return held.select(F.explode("years").alias("experience"), "best", "first_best").groupBy("experience").agg(
        F.count(F.lit(1)).alias("climbers"),
        F.avg("best").alias("mean_best"),
        F.avg(F.col("best") - F.col("first_best")).alias("mean_gain"),
    )
