"""Daily weather analyses over station records and long-form observations.

Inputs
------
``station_lines``: fixed-width station records.  ``weather_obs``: one row per
(station, yyyyMMdd date, element, value in tenths) as delivered in yearly
files, with repeats, late rows, revisions and quality-failed rows.

Every value-based analysis reads :func:`clean_observations`: quality-failed
and missing (-9999) rows set aside, one row per (station, date, element), the
version from the latest file.  Year filters are written on the raw integer
date so they reach the Parquet scan and prune row groups; filters on the key
columns also pass below the deduplicating aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.dates import yyyymmdd_to_date, yyyymmdd_year_range
from lumenstat.functions.numeric import safe_corr
from lumenstat.operators.aggregate import histogram, top_k, upper_median
from lumenstat.sources.fixed_width import Field, scan_fixed_width
from lumenstat.tables import load

# Zero-based, end-exclusive positions of the station record fields.
STATION_FIELDS = (
    Field("station", 0, 11),
    Field("lat", 12, 20, "double"),
    Field("lon", 21, 30, "double"),
    Field("elev", 31, 37, "double"),
    Field("state", 38, 40),
    Field("name", 41, 71),
)
# Elevation code for an unknown elevation.
UNKNOWN_ELEVATION = -999.9
# Value code for a missing observation.
MISSING_VALUE = -9999
# Latitude cuts of the three bands; a latitude equal to a cut is in no band.
BAND_CUTS = (35.0, 42.0)


# --------------------------------------------------------------------------
# ingestion


def parse_stations(station_lines: DataFrame) -> DataFrame:
    """Typed station table, one row per line: station, lat, lon, elev (null
    for the unknown code), state, name (empty becomes null), country (first
    two characters of the station id)."""
    parsed = scan_fixed_width(station_lines, STATION_FIELDS)
    return parsed.select(
        "station",
        "lat",
        "lon",
        F.when(F.col("elev") != UNKNOWN_ELEVATION, F.col("elev")).alias("elev"),
        "state",
        "name",
        F.when(F.length("station") >= 2, F.substring("station", 1, 2)).alias("country"),
    )


def unique_stations(stations: DataFrame) -> DataFrame:
    """One row per station id (a deterministic pick if the list repeats one),
    for lookups that must not multiply observations."""
    cols = [c for c in stations.columns if c != "station"]
    return (
        stations.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.min(F.struct(*cols)).alias("_s"))
        .select("station", *[F.col("_s").getField(c).alias(c) for c in cols])
    )


def is_bad(obs: DataFrame):
    return (F.col("value") == MISSING_VALUE) | F.col("qflag").isNotNull() | F.col("value").isNull()


def good_observations(obs: DataFrame) -> DataFrame:
    """Rows that passed quality checks, repeats and old versions included.
    Enough for questions about which stations reported at all."""
    return obs.where(~is_bad(obs))


def quarantined_observations(obs: DataFrame) -> DataFrame:
    """Rows with a quality flag or the missing-value code."""
    return obs.where(is_bad(obs))


def clean_observations(obs: DataFrame) -> DataFrame:
    """One row per (station, obs_date, element) among good rows: the version
    from the largest ``file_year``; identical repeats collapse.

    The pick is one aggregate whose partial step runs on every mapper, so
    repeated copies (however many) are merged before the shuffle.  The result
    is independent of row order and file splits.
    """
    version = F.struct("file_year", "value", "mflag", "sflag", "obs_time")
    kept = (
        good_observations(obs)
        .groupBy("obs_date", "station", "element")  # sorted in this order: numbers compare faster than text
        .agg(F.max(version).alias("_v"))
    )
    return kept.select(
        "station",
        yyyymmdd_to_date("obs_date").alias("obs_date"),
        (F.col("obs_date") / 10000).cast("int").alias("year"),
        "element",
        F.col("_v.value").alias("value"),
        F.col("_v.mflag").alias("mflag"),
        F.col("_v.sflag").alias("sflag"),
        F.col("_v.obs_time").alias("obs_time"),
        F.col("_v.file_year").alias("file_year"),
        F.col("obs_date").alias("obs_day"),
    )


def _clean(spark: SparkSession, data_dir: str, year: int | None = None, elements: Sequence[str] | None = None,
           years: Sequence[int] | None = None) -> DataFrame:
    obs = load(spark, data_dir, "weather_obs")
    if year is not None:
        obs = obs.where(yyyymmdd_year_range("obs_date", year))
    if years is not None:
        cond = None
        for y in years:
            c = yyyymmdd_year_range("obs_date", y)
            cond = c if cond is None else cond | c
        obs = obs.where(cond)
    if elements is not None:
        obs = obs.where(F.col("element").isin(list(elements)))
    return clean_observations(obs)


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stations(load(spark, data_dir, "station_lines"))


def _chosen_stations(spark: SparkSession, data_dir: str, state: str | None, country: str | None,
                     name_part: str | None) -> DataFrame:
    """Ids of the listed stations that meet every condition given."""
    st = _stations(spark, data_dir)
    if state is not None:
        st = st.where(F.col("state") == state)
    if country is not None:
        st = st.where(F.col("country") == country)
    if name_part is not None:
        st = st.where(F.col("name").contains(name_part))
    return st.select("station")


CLEAN_COLUMNS = ("station", "obs_date", "year", "element", "value", "mflag", "sflag", "obs_time", "file_year")


def weather_ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily table: one row per (station, obs_date, element)."""
    return _clean(spark, data_dir).select(*CLEAN_COLUMNS)


def write_clean_daily(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the clean table partitioned by year under ``out_dir/clean``
    and the quarantined rows under ``out_dir/quarantine``."""
    obs = load(spark, data_dir, "weather_obs")
    clean_observations(obs).select(*CLEAN_COLUMNS).write.mode(mode).partitionBy("year").parquet(
        f"{out_dir}/clean"
    )
    quarantined_observations(obs).write.mode(mode).parquet(f"{out_dir}/quarantine")


def station_catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station table from the fixed-width station file."""
    return _stations(spark, data_dir)


def write_station_catalog(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the typed station table."""
    _stations(spark, data_dir).write.mode(mode).parquet(f"{out_dir}/stations")


WIDE_ELEMENTS = {"tmax": "TMAX", "tmin": "TMIN", "prcp": "PRCP"}


def _side_by_side(readings: DataFrame) -> DataFrame:
    """One row per station-day from tenths in ``tmax``, ``tmin`` and ``prcp``."""
    wide = readings.groupBy("station", "obs_date").agg(*[F.max(c).alias(c) for c in WIDE_ELEMENTS])
    return wide.select(
        "station",
        "obs_date",
        (F.col("tmax") / 10.0).alias("tmax_c"),
        (F.col("tmin") / 10.0).alias("tmin_c"),
        (F.col("prcp") / 10.0).alias("prcp_mm"),
        (F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("prcp").isNotNull()).alias("complete"),
    )


def daily_wide(clean: DataFrame) -> DataFrame:
    """One row per station-day with any TMAX, TMIN or PRCP: tmax_c, tmin_c,
    prcp_mm (value / 10) and ``complete`` when all three are present."""
    return _side_by_side(clean.where(F.col("element").isin(*WIDE_ELEMENTS.values())).select(
        "station", "obs_date", *[F.when(F.col("element") == e, F.col("value")).alias(c) for c, e in WIDE_ELEMENTS.items()]
    ))


def weather_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum and minimum temperature and precipitation of each station-day
    side by side.

    Only values are needed, so the version that :func:`clean_observations`
    keeps is found as the largest of one number, file year before value.
    Spark aggregates numbers by hash, without sorting the observations.
    """
    low = 1 << 31
    obs = good_observations(load(spark, data_dir, "weather_obs")).where(F.col("element").isin(*WIDE_ELEMENTS.values()))
    file_year = F.coalesce(F.col("file_year").cast("long"), F.lit(-low))
    version = file_year * F.lit(1 << 32) + (F.col("value").cast("long") + F.lit(low))
    latest = obs.groupBy("station", "obs_date").agg(
        *[F.max(F.when(F.col("element") == e, version)).alias(c) for c, e in WIDE_ELEMENTS.items()]
    )
    value = lambda c: (F.col(c).bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(low)).cast("int")
    return _side_by_side(latest.select(
        "station", yyyymmdd_to_date("obs_date").alias("obs_date"), *[value(c).alias(c) for c in WIDE_ELEMENTS]
    ))


def write_daily_wide(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Job: write the wide daily table partitioned by year."""
    weather_daily_wide(spark, data_dir).withColumn("year", F.year("obs_date")).write.mode(mode).partitionBy(
        "year"
    ).parquet(f"{out_dir}/daily_wide")


def wx_element_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, element): stations with a clean row, clean keys,
    quarantined rows (repeats counted) and late clean rows, from one scan."""
    obs = load(spark, data_dir, "weather_obs")
    bad = is_bad(obs)
    per_key = obs.groupBy("station", "obs_date", "element").agg(
        F.max(F.when(~bad, F.col("file_year"))).alias("kept_file_year"),
        F.count_if(bad).alias("bad"),
    )
    year = (F.col("obs_date") / 10000).cast("int")
    has_clean = F.col("kept_file_year").isNotNull()
    return (
        per_key.withColumn("year", year)
        .groupBy("year", "element")
        .agg(
            F.count_distinct(F.when(has_clean, F.col("station"))).alias("stations"),
            F.count_if(has_clean).alias("clean_rows"),
            F.sum("bad").cast("long").alias("bad_rows"),
            F.count_if(F.col("kept_file_year") > F.col("year")).alias("late_rows"),
        )
    )


# --------------------------------------------------------------------------
# station questions


def wx_station_count(spark: SparkSession, data_dir: str, state: str = "TX", name_part: str = "SAN") -> DataFrame:
    """Distinct stations of ``state`` and those whose name contains
    ``name_part`` (case-sensitive)."""
    st = _stations(spark, data_dir).where(F.col("state") == state)
    return st.agg(
        F.count_distinct("station").alias("stations"),
        F.count_distinct(F.when(F.col("name").contains(name_part), F.col("station"))).alias("matching"),
    )


def wx_reporting_stations(spark: SparkSession, data_dir: str, state: str | None = "TX", year: int = 2017,
                          element: str = "TMAX", country: str | None = None,
                          name_part: str | None = None) -> DataFrame:
    """Stations chosen by state, country and part of the name; those with any clean observation in ``year``;
    those with a clean observation of ``element`` in it."""
    st = _chosen_stations(spark, data_dir, state, country, name_part).distinct()
    obs = good_observations(load(spark, data_dir, "weather_obs").where(yyyymmdd_year_range("obs_date", year)))
    reported = obs.groupBy("station").agg(F.max((F.col("element") == element).cast("int")).alias("has_element"))
    joined = st.join(reported, "station", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("state_stations"),
        F.count("has_element").alias("reporting"),
        F.count_if(F.col("has_element") == 1).alias("reporting_element"),
    )


def wx_hottest_reading(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """The largest clean TMAX of ``year`` with its station's name."""
    tmax = _clean(spark, data_dir, year=year, elements=("TMAX",))
    best = top_k(tmax, [F.col("value").desc(), F.col("station").asc(), F.col("obs_date").asc()], 1, rank_col=None)
    names = unique_stations(_stations(spark, data_dir)).select("station", "name")
    return best.join(names, "station", "left").select(
        "station", "name", "obs_date", (F.col("value") / 10.0).alias("tmax_c")
    )


def wx_silent_stations(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Listed stations with no clean observation dated in ``year``."""
    st = _stations(spark, data_dir).where(F.col("station").isNotNull()).select("station").distinct()
    obs = good_observations(load(spark, data_dir, "weather_obs").where(yyyymmdd_year_range("obs_date", year)))
    return st.join(obs.select("station"), "station", "left_anti")


def wx_max_rainfall(spark: SparkSession, data_dir: str, state: str | None = "TX", year: int = 2017,
                    country: str | None = None, name_part: str | None = None) -> DataFrame:
    """The wettest PRCP station-day of ``year`` among the stations chosen by
    state, country and part of the name (None: any)."""
    prcp = _clean(spark, data_dir, year=year, elements=("PRCP",))
    st = _chosen_stations(spark, data_dir, state, country, name_part)
    in_state = prcp.join(st, "station", "left_semi")
    best = top_k(in_state, [F.col("value").desc(), F.col("station").asc(), F.col("obs_date").asc()], 1, rank_col=None)
    return best.select("station", "obs_date", (F.col("value") / 10.0).alias("prcp_mm"))


def wx_largest_rise(spark: SparkSession, data_dir: str, state: str | None = "TX", year: int = 2017,
                    max_gap: int | None = None, country: str | None = None, name_part: str | None = None) -> DataFrame:
    """Largest TMAX increase between a station's successive clean readings in
    ``year`` (stations chosen by state, country and part of the name); ``max_gap`` limits the days between.

    After deduplication a station has at most one TMAX per day, so each
    window partition holds at most 366 rows.
    """
    from pyspark.sql import Window

    tmax = _clean(spark, data_dir, year=year, elements=("TMAX",))
    st = _chosen_stations(spark, data_dir, state, country, name_part)
    tmax = tmax.join(st, "station", "left_semi")
    w = Window.partitionBy("station").orderBy("obs_date")
    pairs = tmax.select(
        "station",
        "obs_date",
        "value",
        F.lag("obs_date").over(w).alias("prev_date"),
        F.lag("value").over(w).alias("prev_value"),
    ).where(F.col("prev_date").isNotNull())
    if max_gap is not None:
        pairs = pairs.where(F.datediff("obs_date", "prev_date") <= max_gap)
    pairs = pairs.withColumn("rise", F.col("value") - F.col("prev_value"))
    best = top_k(pairs, [F.col("rise").desc(), F.col("station").asc(), F.col("obs_date").asc()], 1, rank_col=None)
    return best.select("station", "prev_date", "obs_date", (F.col("rise") / 10.0).alias("rise_c"))


def _station_day_pair(clean: DataFrame, a: str, b: str) -> DataFrame:
    """Station-days with both elements ``a`` and ``b``: columns station,
    obs_date, a, b (raw values)."""
    return (
        clean.where(F.col("element").isin(a, b))
        .groupBy("station", "obs_date")
        .agg(
            F.max(F.when(F.col("element") == a, F.col("value"))).alias(a),
            F.max(F.when(F.col("element") == b, F.col("value"))).alias(b),
        )
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
    )


def wx_temp_rain_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, Pearson r of TMAX and PRCP over days with both."""
    days = _station_day_pair(_clean(spark, data_dir, elements=("TMAX", "PRCP")), "TMAX", "PRCP")
    return (
        days.groupBy("station")
        .agg(F.count(F.lit(1)).alias("days"), safe_corr("TMAX", "PRCP").alias("r"))
        .where(F.col("days") >= 2)
    )


def wx_station_series(spark: SparkSession, data_dir: str, state: str = "TX", year: int = 2017) -> DataFrame:
    """Daily TMAX in degrees by day of year for the stations of ``state``."""
    tmax = _clean(spark, data_dir, year=year, elements=("TMAX",))
    st = _stations(spark, data_dir).where(F.col("state") == state).select("station")
    return tmax.join(st, "station", "left_semi").select(
        "station", "obs_date", F.dayofyear("obs_date").alias("day_of_year"), (F.col("value") / 10.0).alias("tmax_c")
    )


def wx_largest_daily_range(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """The station-day of ``year`` with the widest |TMAX - TMIN|."""
    days = _station_day_pair(_clean(spark, data_dir, year=year, elements=("TMAX", "TMIN")), "TMAX", "TMIN")
    days = days.withColumn("range", F.abs(F.col("TMAX") - F.col("TMIN")))
    best = top_k(days, [F.col("range").desc(), F.col("station").asc(), F.col("obs_date").asc()], 1, rank_col=None)
    return best.select("station", "obs_date", (F.col("range") / 10.0).alias("range_c"))


def wx_largest_station_range(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """The station whose pooled TMAX and TMIN readings of ``year`` span the
    widest range."""
    temps = _clean(spark, data_dir, year=year, elements=("TMAX", "TMIN"))
    per = temps.groupBy("station").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    per = per.withColumn("range", F.col("hi") - F.col("lo"))
    best = top_k(per, [F.col("range").desc(), F.col("station").asc()], 1, rank_col=None)
    return best.select(
        "station", (F.col("lo") / 10.0).alias("min_c"), (F.col("hi") / 10.0).alias("max_c"),
        (F.col("range") / 10.0).alias("range_c"),
    )


def wx_country_stddev(spark: SparkSession, data_dir: str, country: str = "US", year: int = 2017) -> DataFrame:
    """Per element (TMAX, TMIN): readings, mean and population deviation in
    degrees, for stations of ``country``."""
    temps = _clean(spark, data_dir, year=year, elements=("TMAX", "TMIN")).where(
        F.substring("station", 1, 2) == country
    )
    deg = F.col("value") / 10.0
    return temps.groupBy("element").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(deg).alias("mean_c"), F.stddev_pop(deg).alias("stddev_c")
    )


def latitude_band(lat, cuts: Sequence[float] = BAND_CUTS):
    """'low' below the first cut, 'mid' strictly between, 'high' above the
    second; a latitude equal to a cut, or null, is in no band."""
    lo, hi = cuts
    return (
        F.when(lat < lo, F.lit("low"))
        .when((lat > lo) & (lat < hi), F.lit("mid"))
        .when(lat > hi, F.lit("high"))
    )


def _banded(spark: SparkSession, data_dir: str, clean: DataFrame, country: str, cuts) -> DataFrame:
    st = unique_stations(_stations(spark, data_dir)).select("station", "lat")
    obs = clean.where(F.substring("station", 1, 2) == country)
    return obs.join(st, "station").withColumn("band", latitude_band(F.col("lat"), cuts)).where(
        F.col("band").isNotNull()
    )


def wx_band_stddev_high(spark: SparkSession, data_dir: str, country: str = "US", year: int = 2017,
                        cuts: Sequence[float] = BAND_CUTS) -> DataFrame:
    """Population deviation of clean TMAX (degrees) per latitude band."""
    tmax = _clean(spark, data_dir, year=year, elements=("TMAX",))
    b = _banded(spark, data_dir, tmax, country, cuts)
    return b.groupBy("band").agg(
        F.count(F.lit(1)).alias("readings"), F.stddev_pop(F.col("value") / 10.0).alias("stddev_c")
    )


def wx_band_stddev_mean(spark: SparkSession, data_dir: str, country: str = "US", year: int = 2017,
                        cuts: Sequence[float] = BAND_CUTS) -> DataFrame:
    """Population deviation per band of the daily mean (TMAX + TMIN) / 2,
    over station-days with both readings."""
    days = _station_day_pair(_clean(spark, data_dir, year=year, elements=("TMAX", "TMIN")), "TMAX", "TMIN")
    b = _banded(spark, data_dir, days, country, cuts)
    mean = (F.col("TMAX") + F.col("TMIN")) / 20.0
    return b.groupBy("band").agg(F.count(F.lit(1)).alias("days"), F.stddev_pop(mean).alias("stddev_c"))


def wx_band_histogram(spark: SparkSession, data_dir: str, country: str = "US", year: int = 2017,
                      cuts: Sequence[float] = BAND_CUTS, lo: int = 0, hi: int = 500, bins: int = 500) -> DataFrame:
    """TMAX histogram (tenths, ``bins`` even bins over [lo, hi]) per band,
    every band and bin present, empty bins 0."""
    tmax = _clean(spark, data_dir, year=year, elements=("TMAX",))
    b = _banded(spark, data_dir, tmax, country, cuts)
    bands = spark.createDataFrame([("low",), ("mid",), ("high",)], "band string")
    h = histogram(b, "value", lo, hi, bins, by=["band"], groups=bands)
    return h.select(
        "band", "bin", (F.col("lo") / 10.0).alias("lo_c"), (F.col("hi") / 10.0).alias("hi_c"),
        F.col("count").alias("readings"),
    )


def wx_station_mean_map(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Mean clean TMAX per listed station of ``year`` with coordinates."""
    tmax = _clean(spark, data_dir, year=year, elements=("TMAX",))
    per = tmax.groupBy("station").agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"))
    st = unique_stations(_stations(spark, data_dir)).select("station", "lat", "lon")
    return per.join(st, "station").select(
        "station", "lat", "lon", "readings", (F.col("mean") / 10.0).alias("mean_tmax_c")
    )


def wx_common_stations(spark: SparkSession, data_dir: str, y1: int = 1990, y2: int = 2017) -> DataFrame:
    """Stations with a clean observation in both ``y1`` and ``y2``."""
    obs = load(spark, data_dir, "weather_obs").where(
        yyyymmdd_year_range("obs_date", y1) | yyyymmdd_year_range("obs_date", y2)
    )
    year = (F.col("obs_date") / 10000).cast("int")
    per = good_observations(obs).groupBy("station").agg(
        F.max((year == y1).cast("int")).alias("a"), F.max((year == y2).cast("int")).alias("b")
    )
    return per.agg(F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("stations"))


def wx_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of pooled clean TMAX and TMIN readings per year, in degrees."""
    temps = _clean(spark, data_dir, elements=("TMAX", "TMIN"))
    return temps.groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"), (F.avg("value") / 10.0).alias("mean_c")
    )


DEFAULT_PANEL_YEARS = tuple(range(1990, 2017, 2))


def wx_yearly_mean_panel(spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_PANEL_YEARS) -> DataFrame:
    """Yearly pooled mean temperature over the panel of stations with a clean
    TMAX or TMIN reading in every listed year."""
    years = [int(y) for y in years]
    temps = _clean(spark, data_dir, elements=("TMAX", "TMIN"), years=years)
    per_station_year = temps.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")
    )
    panel = (
        per_station_year.groupBy("station")
        .agg(F.count(F.lit(1)).alias("years_seen"))
        .where(F.col("years_seen") == len(years))
        .select("station")
    )
    per_year = (
        per_station_year.join(panel, "station", "left_semi")
        .groupBy("year")
        .agg(F.sum("n").alias("readings"), F.sum("s").alias("total"))
    )
    axis = panel.agg(F.count(F.lit(1)).alias("stations")).select(
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year"), "stations"
    )
    return axis.join(per_year, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        "stations",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        (F.col("total") / F.col("readings") / 10.0).alias("mean_c"),
    )


def wx_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the hottest day (largest TMAX) and the wettest day
    (largest PRCP), earliest date on ties."""
    clean = _clean(spark, data_dir, elements=("TMAX", "PRCP"))
    is_t, is_p = F.col("element") == "TMAX", F.col("element") == "PRCP"
    # negated yyyyMMdd makes the earlier date win a tie on value
    per = clean.groupBy("station").agg(
        F.max_by(F.when(is_t, F.struct("obs_date", "value")), F.when(is_t, F.struct("value", -F.col("obs_day")))).alias("t"),
        F.max_by(F.when(is_p, F.struct("obs_date", "value")), F.when(is_p, F.struct("value", -F.col("obs_day")))).alias("p"),
    )
    return per.select(
        "station",
        F.col("t.obs_date").alias("hottest_date"),
        (F.col("t.value") / 10.0).alias("tmax_c"),
        F.col("p.obs_date").alias("wettest_date"),
        (F.col("p.value") / 10.0).alias("prcp_mm"),
    )


def wx_rainy_days(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Per station: days with clean PRCP, rainy days (PRCP > threshold), their
    share, and the mean TMAX over days with PRCP >= threshold."""
    clean = _clean(spark, data_dir, elements=("TMAX", "PRCP"))
    days = clean.groupBy("station", "obs_date").agg(
        F.max(F.when(F.col("element") == "PRCP", F.col("value"))).alias("prcp"),
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
    ).where(F.col("prcp").isNotNull())
    per = days.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("prcp") > threshold).alias("rainy_days"),
        F.avg(F.when(F.col("prcp") >= threshold, F.col("tmax"))).alias("mean_tmax_rainy"),
    )
    return per.select(
        "station", "days", "rainy_days", (F.col("rainy_days") / F.col("days")).alias("rainy_share"),
        (F.col("mean_tmax_rainy") / 10.0).alias("mean_tmax_rainy_c"),
    )


def wx_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: mean TMAX, mean PRCP and the upper
    median of PRCP."""
    clean = _clean(spark, data_dir, elements=("TMAX", "PRCP"))
    clean = clean.withColumn("month", F.month("obs_date")).withColumn(
        "prcp", F.when(F.col("element") == "PRCP", F.col("value"))
    )
    per = clean.groupBy("station", "month").agg(
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("t"),
        F.avg("prcp").alias("p"),
        upper_median("prcp").alias("m"),
    )
    return per.select(
        "station", F.col("month").cast("int").alias("month"), (F.col("t") / 10.0).alias("mean_tmax_c"),
        (F.col("p") / 10.0).alias("mean_prcp_mm"), (F.col("m") / 10.0).alias("median_prcp_mm"),
    )


def wx_monthly_rain_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate PRCP quartiles per station and month from a mergeable
    quantile sketch (each answer is an actual reading, rank error about
    n / accuracy)."""
    prcp = _clean(spark, data_dir, elements=("PRCP",)).withColumn("month", F.month("obs_date"))
    per = prcp.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return per.select(
        "station", F.col("month").cast("int").alias("month"), "readings",
        (F.col("q")[0] / 10.0).alias("p25_mm"), (F.col("q")[1] / 10.0).alias("p50_mm"),
        (F.col("q")[2] / 10.0).alias("p75_mm"),
    )


def wx_station_data_gaps(spark: SparkSession, data_dir: str,
                         elements: Sequence[str] = ("TMAX", "TMIN", "PRCP")) -> DataFrame:
    """Per station, year and element: clean readings, first and last reading
    date, and the longest gap in days between successive readings (0 when
    there is a single reading).  After deduplication a group holds at most
    one reading per day, so each window partition is at most 366 rows."""
    from pyspark.sql import Window

    clean = _clean(spark, data_dir, elements=list(elements))
    w = Window.partitionBy("station", "year", "element").orderBy("obs_date")
    gaps = clean.select(
        "station", "year", "element", "obs_date",
        F.datediff("obs_date", F.lag("obs_date").over(w)).alias("gap"),
    )
    return gaps.groupBy("station", "year", "element").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"),
    )


# --------------------------------------------------------------------------
# records, places, errors and trends

# Lowest and highest air temperature ever recorded, in tenths of a degree.
COLDEST_EVER, HOTTEST_EVER = -892, 567


def wx_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest, coldest and wettest clean reading of each country, with
    its station and date; ties go to the smallest station, then the earliest
    date."""
    clean = _clean(spark, data_dir, elements=("TMAX", "TMIN", "PRCP"))
    record = (
        F.when(F.col("element") == "TMAX", "hottest").when(F.col("element") == "TMIN", "coldest").otherwise("wettest")
    )
    # the smallest struct is the record, so each mapper keeps one row a group
    order = F.when(F.col("element") == "TMIN", F.col("value")).otherwise(-F.col("value"))
    best = clean.groupBy(F.substring("station", 1, 2).alias("country"), record.alias("record")).agg(
        F.min(F.struct(order.alias("order"), "station", "obs_date", "value")).alias("best")
    )
    names = _stations(spark, data_dir).groupBy("station").agg(F.min("name").alias("name"))
    return best.select("country", "record", "best.station", "best.obs_date", "best.value").join(
        names, "station", "left"
    ).select("country", "record", "station", "name", "obs_date", (F.col("value") / 10.0).alias("value"))


def wx_place_history(spark: SparkSession, data_dir: str, state: str = "TX", name_part: str = "SAN") -> DataFrame:
    """Per year, over the stations of ``state`` whose name contains
    ``name_part``: stations with a TMAX, the largest rise between a station's
    successive readings of the year, and the correlation of TMAX and PRCP over
    the station-days with both."""
    from pyspark.sql import Window

    places = _stations(spark, data_dir).where((F.col("state") == state) & F.col("name").contains(name_part))
    obs = load(spark, data_dir, "weather_obs").join(places.select("station"), "station", "left_semi")
    days = daily_wide(clean_observations(obs.where(F.col("element").isin("TMAX", "PRCP")))).withColumn(
        "year", F.year("obs_date")
    )
    # one station's readings of one year
    earlier = Window.partitionBy("station", "year").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    tenths = F.round(F.col("tmax_c") * 10).cast("int")
    days = days.withColumn("tmax", tenths)
    days = days.withColumn("rise", F.col("tmax") - F.last("tmax", ignorenulls=True).over(earlier))
    both = F.col("tmax").isNotNull() & F.col("prcp_mm").isNotNull()
    return (
        days.groupBy("year")
        .agg(
            F.count_distinct(F.when(F.col("tmax").isNotNull(), F.col("station"))).alias("stations"),
            (F.max("rise") / 10.0).alias("rise_c"),
            F.count_if(both).alias("days"),
            safe_corr("tmax_c", "prcp_mm").alias("r"),
        )
        .where(F.col("stations") > 0)
    )


def wx_suspect_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose clean temperatures cannot be true: a minimum above
    the maximum, or a reading beyond the world's records."""
    days = (
        _clean(spark, data_dir, elements=("TMAX", "TMIN"))
        .groupBy("station", "obs_date")
        .agg(
            F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
            F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
        )
    )
    highest, lowest = F.greatest("tmax", "tmin"), F.least("tmax", "tmin")
    return days.select(
        "station", "obs_date", (F.col("tmax") / 10.0).alias("tmax_c"), (F.col("tmin") / 10.0).alias("tmin_c"),
        F.coalesce(F.col("tmin") > F.col("tmax"), F.lit(False)).alias("crossed"),
        ((highest > HOTTEST_EVER) | (lowest < COLDEST_EVER)).alias("beyond_record"),
    ).where("crossed OR beyond_record")


def wx_yearly_anomaly(spark: SparkSession, data_dir: str, first: int = 1981, last: int = 2010) -> DataFrame:
    """Per year and element, how far readings lie on average from the normal
    of their own station and calendar month (its mean over the years ``first``
    to ``last``).  Readings without a normal are left out.

    Readings are summed per station, month and year first, so the normals are
    taken over at most one row a year."""
    from pyspark.sql import Window

    monthly = (
        _clean(spark, data_dir, elements=("TMAX", "TMIN"))
        .groupBy("station", "element", F.month("obs_date").alias("month"), "year")
        .agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    )
    own = Window.partitionBy("station", "element", "month")
    in_period = F.col("year").between(first, last)
    normal = F.try_divide(F.sum(F.when(in_period, F.col("total"))).over(own), F.sum(F.when(in_period, F.col("n"))).over(own))
    return (
        monthly.withColumn("normal", normal)
        .where(F.col("normal").isNotNull())
        .groupBy("year", "element")
        .agg(
            F.count_distinct("station").alias("stations"),
            F.sum("n").alias("readings"),
            (F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n") / 10.0).alias("anomaly_c"),
        )
    )


# Order of the fields in a yearly observation file, which has no header.
YEARLY_FILE_SCHEMA = (
    "station string, obs_date int, element string, value int, mflag string, qflag string, sflag string, obs_time string"
)


def yearly_file_summary(obs: DataFrame) -> DataFrame:
    """Rows, stations, date span, failed and missing readings and the sum of
    the others, for each ``file_year`` of the rows as delivered."""
    missing = F.col("value") == MISSING_VALUE
    return obs.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station").alias("stations"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count("qflag").alias("failed"),
        F.count_if(missing).alias("missing"),
        F.sum(F.when(~missing, F.col("value"))).alias("value_sum"),
    )
