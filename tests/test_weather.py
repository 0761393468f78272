"""Weather analyses against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumenstat.plans import weather as W
from lumenstat.plans import weather_sql as Q
from lumenstat.streaming import weather_load
from lumenstat.tables import SCHEMAS
from tests.conftest import check_against_sql, sf_dir

CASES = [
    (W.weather_ingest_daily, Q.WEATHER_INGEST_DAILY_SQL),
    (W.station_catalog_parse, Q.STATION_CATALOG_PARSE_SQL),
    (W.weather_daily_wide, Q.WEATHER_DAILY_WIDE_SQL),
    (W.wx_element_coverage, Q.WX_ELEMENT_COVERAGE_SQL),
    (W.wx_station_count, Q.WX_STATION_COUNT_SQL),
    (W.wx_reporting_stations, Q.WX_REPORTING_STATIONS_SQL),
    (W.wx_hottest_reading, Q.WX_HOTTEST_READING_SQL),
    (W.wx_silent_stations, Q.WX_SILENT_STATIONS_SQL),
    (W.wx_max_rainfall, Q.WX_MAX_RAINFALL_SQL),
    (W.wx_largest_rise, Q.WX_LARGEST_RISE_SQL),
    (W.wx_temp_rain_corr, Q.WX_TEMP_RAIN_CORR_SQL),
    (W.wx_station_series, Q.WX_STATION_SERIES_SQL),
    (W.wx_largest_daily_range, Q.WX_LARGEST_DAILY_RANGE_SQL),
    (W.wx_largest_station_range, Q.WX_LARGEST_STATION_RANGE_SQL),
    (W.wx_country_stddev, Q.WX_COUNTRY_STDDEV_SQL),
    (W.wx_band_stddev_high, Q.WX_BAND_STDDEV_HIGH_SQL),
    (W.wx_band_stddev_mean, Q.WX_BAND_STDDEV_MEAN_SQL),
    (W.wx_band_histogram, Q.WX_BAND_HISTOGRAM_SQL),
    (W.wx_station_mean_map, Q.WX_STATION_MEAN_MAP_SQL),
    (W.wx_common_stations, Q.WX_COMMON_STATIONS_SQL),
    (W.wx_yearly_mean, Q.WX_YEARLY_MEAN_SQL),
    (W.wx_yearly_mean_panel, Q.WX_YEARLY_MEAN_PANEL_SQL),
    (W.wx_extreme_days, Q.WX_EXTREME_DAYS_SQL),
    (W.wx_rainy_days, Q.WX_RAINY_DAYS_SQL),
    (W.wx_monthly_climate, Q.WX_MONTHLY_CLIMATE_SQL),
    (W.wx_station_data_gaps, Q.WX_STATION_DATA_GAPS_SQL),
    (W.wx_country_records, Q.WX_COUNTRY_RECORDS_SQL),
    (W.wx_place_history, Q.WX_PLACE_HISTORY_SQL),
    (W.wx_suspect_days, Q.WX_SUSPECT_DAYS_SQL),
    (W.wx_yearly_anomaly, Q.WX_YEARLY_ANOMALY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_against_sql(spark, fn, sql, sf):
    folder = sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd")
    check_against_sql(spark, fn, sql, folder)


def _station_line(station, lat, lon, elev, state, name):
    return f"{station:<12}{lat:>8.4f} {lon:>9.4f} {elev:>6.1f} {state:<2} {name}"


def _obs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["weather_obs"])


def test_clean_keeps_latest_file_and_drops_bad(spark):
    rows = [
        ("US1", 20170101, "TMAX", 100, None, None, "S", None, 2017),
        ("US1", 20170101, "TMAX", 100, None, None, "S", None, 2017),  # exact repeat
        ("US1", 20170101, "TMAX", 120, None, None, "S", None, 2018),  # revision
        ("US1", 20170102, "TMAX", -9999, None, None, "S", None, 2017),  # missing
        ("US1", 20170103, "TMAX", 50, None, "X", "S", None, 2017),  # failed check
    ]
    out = W.clean_observations(_obs(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["value"] == 120 and out[0]["file_year"] == 2018 and out[0]["year"] == 2017
    assert out[0]["obs_date"] == dt.date(2017, 1, 1)


def test_wide_days_take_the_latest_file_without_sorting(spark, tmp_path):
    rows = [
        ("US1", 20170101, "TMIN", 90, None, None, "S", None, 2017),
        ("US1", 20170101, "TMIN", -120, None, None, "S", None, 2018),  # revision to a lower value
        ("US1", 20170101, "TMIN", 300, None, "X", "S", None, 2019),  # failed check
        ("US1", 20170101, "TMAX", -5, None, None, "S", None, 2018),
        ("US1", 20170101, "TMAX", -3, None, None, "S", None, 2018),  # same file: the larger value
        ("US1", 20170101, "PRCP", 0, None, None, "S", None, None),
        ("US1", 20170102, "SNOW", 7, None, None, "S", None, 2017),
    ]
    _obs(spark, rows).write.parquet(f"{tmp_path}/weather_obs.parquet")
    wide = W.weather_daily_wide(spark, str(tmp_path))
    assert [tuple(r) for r in wide.collect()] == [("US1", dt.date(2017, 1, 1), -0.3, -12.0, 0.0, True)]
    assert "SortAggregate" not in wide._jdf.queryExecution().executedPlan().toString()


def test_load_log_has_no_folder_for_each_year(spark, tmp_path):
    rows = [("US1", year * 10000 + 101, "TMAX", year, None, None, "S", None, year) for year in range(1990, 2010)]
    weather_load._merge_batch(_obs(spark, rows), 1, str(tmp_path))
    assert not list(tmp_path.glob("log/batch=1/*/"))
    # a log that an earlier version wrote, with a folder for each year
    revised = [("US1", 19900101, "TMAX", 5, None, None, "S", None, 1995)]
    _obs(spark, revised).write.parquet(f"{tmp_path}/log/batch=0/year=1990")
    clean = weather_load.read_clean_table(spark, str(tmp_path)).collect()
    assert {r["year"]: r["value"] for r in clean} == {year: year for year in range(1991, 2010)} | {1990: 5}
    assert len(clean) == 20


def test_station_parse_keeps_signs_and_short_lines(spark):
    lines = spark.createDataFrame(
        [("XX000000001 -33.5000 -101.2500 -999.9",), ("US000000002  35.0000  -90.0000   12.0 TX SAN TONIO",)],
        "line string",
    )
    got = {r["station"]: r for r in W.parse_stations(lines).collect()}
    a = got["XX000000001"]
    assert a["lat"] == -33.5 and a["lon"] == -101.25 and a["elev"] is None and a["state"] is None and a["name"] is None
    assert a["country"] == "XX"
    b = got["US000000002"]
    assert b["state"] == "TX" and b["name"] == "SAN TONIO" and b["elev"] == 12.0


def test_latitude_bands_exclude_cuts(spark):
    df = spark.createDataFrame([(34.9,), (35.0,), (42.0,), (42.1,), (38.0,)], "lat double")
    got = [r[0] for r in df.select(W.latitude_band(F.col("lat"))).collect()]
    assert got == ["low", None, None, "high", "mid"]


def test_largest_rise_uses_true_previous_date_and_gap(spark, tmp_path):
    rows = [
        ("US1", 20170131, "TMAX", 100, None, None, "S", None, 2017),
        ("US1", 20170201, "TMAX", 120, None, None, "S", None, 2017),
        ("US1", 20170209, "TMAX", 200, None, None, "S", None, 2017),
    ]
    folder = tmp_path / "d"
    folder.mkdir()
    _obs(spark, rows).write.parquet(str(folder / "weather_obs.parquet"))
    spark.createDataFrame([(_station_line("US1", 30.0, -90.0, 10.0, "TX", "A"),)], "line string").write.parquet(
        str(folder / "station_lines.parquet")
    )
    r = W.wx_largest_rise(spark, str(folder)).collect()[0]
    assert r["rise_c"] == 8.0 and r["prev_date"] == dt.date(2017, 2, 1)
    r = W.wx_largest_rise(spark, str(folder), max_gap=1).collect()[0]
    assert r["rise_c"] == 2.0 and r["prev_date"] == dt.date(2017, 1, 31)


def test_upper_median_and_rain_comparisons(spark, tmp_path):
    rows = [("US1", 20170100 + d, "PRCP", v, None, None, "S", None, 2017) for d, v in [(1, 0), (2, 10), (3, 20), (4, 30)]]
    rows += [("US1", 20170100 + d, "TMAX", 100 * d, None, None, "S", None, 2017) for d in (1, 2, 3, 4)]
    folder = tmp_path / "d"
    folder.mkdir()
    _obs(spark, rows).write.parquet(str(folder / "weather_obs.parquet"))
    m = W.wx_monthly_climate(spark, str(folder)).collect()[0]
    assert m["median_prcp_mm"] == 2.0
    r = W.wx_rainy_days(spark, str(folder)).collect()[0]
    assert r["days"] == 4 and r["rainy_days"] == 2
    assert r["mean_tmax_rainy_c"] == pytest.approx(30.0)  # days 2, 3, 4


def test_quantiles_approx_within_rank_bound(spark):
    folder = sf_dir("0.01")
    got = W.wx_monthly_rain_quantiles_approx(spark, folder).toPandas()
    exact = W._clean(spark, folder, elements=("PRCP",)).withColumn("month", F.month("obs_date")).toPandas()
    groups = {k: sorted(g["value"].tolist()) for k, g in exact.groupby(["station", "month"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups[(row.station, row.month)]
        n = len(vals)
        assert row.readings == n
        for q, v in ((0.25, row.p25_mm), (0.5, row.p50_mm), (0.75, row.p75_mm)):
            target = round(v * 10)
            ranks = [i for i, x in enumerate(vals) if x == target]
            assert ranks, "quantile must be an actual reading"
            assert min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_stations_by_country_and_name(spark, tmp_path):
    lines = [_station_line("CA1", 50.0, -100.0, 1.0, "", "SAN LAKE"), _station_line("CA2", 50.0, -100.0, 1.0, "", "HILL"),
             _station_line("US1", 30.0, -100.0, 1.0, "TX", "SAN HILL")]
    spark.createDataFrame([(x,) for x in lines], SCHEMAS["station_lines"]).write.parquet(str(tmp_path / "station_lines.parquet"))
    rows = [(s, 20170100 + d, e, v, None, None, "S", None, 2017) for s, d, e, v in (
        ("CA1", 1, "PRCP", 50), ("CA2", 1, "PRCP", 70), ("US1", 1, "PRCP", 90), ("CA1", 1, "TMAX", 10), ("CA1", 2, "TMAX", 30))]
    spark.createDataFrame(rows, SCHEMAS["weather_obs"]).write.parquet(str(tmp_path / "weather_obs.parquet"))
    folder = str(tmp_path)
    wettest = lambda **choice: W.wx_max_rainfall(spark, folder, **choice).first()["station"]
    assert wettest() == "US1" and wettest(state=None, country="CA") == "CA2"
    assert wettest(state=None, country="CA", name_part="SAN") == "CA1"
    assert W.wx_largest_rise(spark, folder, state=None, name_part="LAKE").first()["station"] == "CA1"
    assert tuple(W.wx_reporting_stations(spark, folder, state=None, country="CA").first()) == (2, 2, 1)
