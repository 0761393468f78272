"""Quarterly county wages, county vote shares and clustering of counties.

``county_wages`` arrives with every column as published text; numbers are cast
with ``try_cast`` so that suppressed or malformed cells become null instead of
failing the job.  Vote shares join on the county FIPS code.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.numeric import to_double, to_long
from lumenstat.functions.strings import drop_last_word
from lumenstat.operators.aggregate import top_k
from lumenstat.plans.labor import LABOR_FORCE, RATE, agreed_value, centroids
from lumenstat.tables import load

# Wage columns used as clustering features, in vector order.
FEATURES = (
    "avg_wkly_wage", "month1_emplvl", "month2_emplvl", "month3_emplvl", "qtrly_contributions", "lq_qtrly_estabs",
)


def unique_votes(votes: DataFrame, drop_states: Sequence[str] = ("AK",)) -> DataFrame:
    """One row per county FIPS (the first by ``per_dem`` descending when a code
    repeats), states in ``drop_states`` removed."""
    cols = [c for c in votes.columns if c != "combined_fips"]
    kept = votes.where(~F.coalesce(F.col("state_abbr").isin(list(drop_states)), F.lit(False)))
    best = kept.groupBy("combined_fips").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("per_dem"), *[F.col(c) for c in cols])).alias("_v")
    )
    return best.select("combined_fips", *[F.col("_v").getField(c).alias(c) for c in cols])


def features_table(wages: DataFrame, votes: DataFrame, level: str = "70", qtr: str = "1") -> DataFrame:
    """One row per county FIPS: the mean of each wage feature over the rows at
    ``level`` and ``qtr``, and the county's ``per_dem``."""
    w = wages.where((F.col("agglvl_code") == level) & (F.col("qtr") == qtr)).select(
        F.trim("area_fips").try_cast("int").alias("fips"), *[to_double(c).alias(c) for c in FEATURES]
    ).where(F.col("fips").isNotNull())
    per_fips = w.groupBy("fips").agg(*[F.avg(c).alias(c) for c in FEATURES])
    v = unique_votes(votes).select(F.col("combined_fips").cast("int").alias("fips"), "per_dem")
    return per_fips.join(v, "fips").select("fips", *FEATURES, "per_dem")


def county_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric wage features and vote share per county."""
    return features_table(load(spark, data_dir, "county_wages"), load(spark, data_dir, "county_votes"))


def write_county_features(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the feature table."""
    county_features_build(spark, data_dir).write.mode(mode).parquet(f"{out_dir}/county_features")


def kmeans_assign(features: DataFrame, k: int = 2, seed: int = 7) -> DataFrame:
    """(fips, cluster): rows with a null feature dropped, each feature row
    scaled to unit Euclidean length, then k-means run to convergence."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer, VectorAssembler

    complete = features.dropna(subset=list(FEATURES))
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(complete)
    vec = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(vec).select("fips", "features")
    # the iterations rescan the input, so it is cached for the fit only
    cached = vec.persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=1e-9, featuresCol="features",
                       predictionCol="cluster").fit(cached)
    finally:
        cached.unpersist()
    return model.transform(vec).select("fips", F.col("cluster").cast("int").alias("cluster"))


def county_vote_kmeans(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """k-means cluster of each county's scaled wage features."""
    return kmeans_assign(county_features_build(spark, data_dir), k=k)


def vote_class(per_dem, k: int):
    """k = 2: 1 when per_dem > 0.5 else 0.  k = 3: 0 below 0.4, 1 up to 0.6,
    2 above."""
    if k == 2:
        return F.when(per_dem > 0.5, 1).otherwise(0)
    if k == 3:
        return F.when(per_dem < 0.4, 0).when(per_dem <= 0.6, 1).otherwise(2)
    raise ValueError("vote classes are defined for k = 2 and k = 3")


def agreement(labelled: DataFrame, k: int, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """One row (k, counties, agreement): the largest share of rows whose
    cluster, mapped one-to-one onto labels, equals the label.

    The confusion counts are aggregated first (at most k * k rows); every
    one-to-one mapping is then scored by one conditional sum each, in the same
    aggregation, so the answer does not depend on how clusters are numbered.
    """
    conf = labelled.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("n"))
    scores = []
    for perm in itertools.permutations(range(k)):
        mapped = F.element_at(F.array(*[F.lit(p) for p in perm]), F.col(cluster) + 1)
        scores.append(F.sum(F.when(mapped == F.col(label), F.col("n")).otherwise(0)))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return conf.agg(
        F.lit(k).cast("int").alias("k"),
        F.sum("n").cast("long").alias("counties"),
        (best / F.sum("n")).alias("agreement"),
    )


def vote_agreement(clusters: DataFrame, votes: DataFrame, k: int) -> DataFrame:
    """Score county cluster labels ``(fips, cluster)`` against the vote class
    of each county (votes deduplicated, Alaska dropped)."""
    v = unique_votes(votes).select(F.col("combined_fips").cast("long").alias("fips"), "per_dem")
    labelled = clusters.select(F.col("fips").cast("long").alias("fips"), "cluster").join(v, "fips").withColumn(
        "label", vote_class(F.col("per_dem"), k)
    )
    return agreement(labelled, k)


def county_cluster_vote_agreement(spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3)) -> DataFrame:
    """Cluster the county features for each k and score against vote classes."""
    feats = county_features_build(spark, data_dir)
    votes = load(spark, data_dir, "county_votes")
    out = None
    for k in ks:
        part = vote_agreement(kmeans_assign(feats, k=k), votes, k)
        out = part if out is None else out.unionByName(part)
    return out


def write_cluster_assignments(spark: SparkSession, data_dir: str, out_dir: str, ks: Sequence[int] = (2, 3),
                              mode: str = "errorifexists") -> None:
    """Job: write the cluster of each county for every k."""
    feats = county_features_build(spark, data_dir)
    for k in ks:
        kmeans_assign(feats, k=k).write.mode(mode).parquet(f"{out_dir}/county_clusters_k{k}")


def county_cluster_map(clusters: DataFrame, votes: DataFrame, zips: DataFrame) -> DataFrame:
    """Per-county cluster labels ``(combined_fips, cluster)`` with the county
    centroid: the county name is the vote row's name without its last word."""
    v = votes.where(F.col("state_abbr") != "AK").select(
        "combined_fips", drop_last_word("county_name").alias("county"), F.col("state_abbr").alias("state")
    )
    cent = centroids(zips).select("county", "state", "lat", "lon")
    return (
        v.join(clusters.select("combined_fips", F.col("cluster").cast("int").alias("cluster")), "combined_fips")
        .join(cent, ["county", "state"])
        .select("combined_fips", "county", "state", "cluster", "lat", "lon")
    )


def wage_record_counts(spark: SparkSession, data_dir: str, levels: tuple[int, int] = (70, 78),
                       area: str = "01001") -> DataFrame:
    """Rows at aggregation levels in ``levels`` (inclusive) and rows of one
    area, counted in one pass."""
    w = load(spark, data_dir, "county_wages")
    lvl = F.trim("agglvl_code").try_cast("int")
    return w.agg(
        F.count_if(lvl.between(levels[0], levels[1])).alias("level_rows"),
        F.count_if(F.col("area_fips") == area).alias("area_rows"),
    )


def wage_top_industries_by_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` industry codes with the most rows."""
    per = load(spark, data_dir, "county_wages").groupBy("industry_code").agg(F.count(F.lit(1)).alias("rows"))
    return top_k(per, [F.col("rows").desc(), "industry_code"], k).select("rank", "industry_code", "rows")


def wage_top_industries_by_wages(spark: SparkSession, data_dir: str, level: str = "78", k: int = 10) -> DataFrame:
    """The ``k`` industries with the largest total quarterly wages at
    ``level``."""
    w = load(spark, data_dir, "county_wages").where(F.col("agglvl_code") == level)
    per = w.groupBy("industry_code").agg(F.sum(to_long("total_qtrly_wages")).alias("total_wages")).where(
        F.col("total_wages").isNotNull()
    )
    return top_k(per, [F.col("total_wages").desc(), "industry_code"], k).select(
        "rank", "industry_code", F.col("total_wages").cast("long").alias("total_wages")
    )


# A county's series id: prefix, five-digit county code, zeros, measure code.
COUNTY_SERIES = r"^LAUCN([0-9]{5})0{8}([0-9]{2})$"
ANNUAL_MEAN = "M13"


def county_profile(labor: DataFrame, wages: DataFrame, votes: DataFrame, year: int = 2016) -> DataFrame:
    """One row per county found in any of the three tables: annual
    unemployment rate and labor force, mean weekly wage over the rows that
    aren't suppressed, and the Democratic share of all votes.

    Each source is reduced to one row a county before they are put together
    by a union and one more aggregation, so no source has to hold the county."""
    series_id = F.trim("series_id")
    measure = F.regexp_extract(series_id, COUNTY_SERIES, 2)
    work = (
        labor.where((F.col("year") == year) & (F.col("period") == ANNUAL_MEAN) & series_id.rlike(COUNTY_SERIES))
        .groupBy(F.regexp_extract(series_id, COUNTY_SERIES, 1).cast("int").alias("fips"))
        .agg(agreed_value(measure == RATE).alias("unemployment_rate"),
             agreed_value(measure == LABOR_FORCE).alias("labor_force"))
    )
    disclosed = ~F.col("disclosure_code").eqNullSafe("N")
    pay = (
        wages.where((F.col("agglvl_code") == "70") & (F.col("year") == str(year)) & disclosed
                    & F.col("area_fips").rlike("^[0-9]{5}$"))
        .distinct()
        .groupBy(F.col("area_fips").cast("int").alias("fips"))
        .agg(F.avg(to_double("avg_wkly_wage")).alias("avg_wkly_wage"))
    )
    share = (
        votes.where(~F.col("state_abbr").eqNullSafe("AK") & F.col("combined_fips").isNotNull())
        .distinct()
        .groupBy(F.col("combined_fips").cast("int").alias("fips"))
        .agg(F.try_divide(F.sum("votes_dem"), F.sum("total_votes")).alias("per_dem"))
    )
    values = ("unemployment_rate", "labor_force", "avg_wkly_wage", "per_dem")
    together = work.unionByName(pay, allowMissingColumns=True).unionByName(share, allowMissingColumns=True)
    return together.groupBy("fips").agg(*[F.max(v).alias(v) for v in values])


def county_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment, wages and votes of each county side by side."""
    return county_profile(*[load(spark, data_dir, t) for t in ("labor_obs", "county_wages", "county_votes")])


def write_county_profile(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the county profile table."""
    county_profile_build(spark, data_dir).write.mode(mode).parquet(f"{out_dir}/county_profile")
