"""Small hand-computed cases for behaviours that are easy to get wrong."""

from __future__ import annotations

import pytest

from lumenstat.plans import climbing, weather
from lumenstat.sources.fixed_width import scan_fixed_width_layout
from lumenstat.tables import SCHEMAS


def _station_line(station, lat, lon, elev, state, name):
    return f"{station:<12}{lat:>8.4f} {lon:>9.4f} {elev:>6.1f} {state:<2} {name}"


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).repartition(3).write.parquet(str(folder / f"{name}.parquet"))


def test_daily_range_and_mean_need_both_readings(spark, tmp_path):
    rows = [
        ("US1", 20170101, "TMIN", 0, None, None, "S", None, 2017),
        ("US1", 20170101, "TMAX", 50, None, None, "S", None, 2017),
        ("US1", 20170102, "TMAX", 300, None, None, "S", None, 2017),
    ]
    _write(spark, tmp_path, "weather_obs", rows)
    r = weather.wx_largest_daily_range(spark, str(tmp_path)).collect()
    assert [(x["range_c"], str(x["obs_date"])) for x in r] == [(5.0, "2017-01-01")]
    lines = [(_station_line("US1", 30.0, -90.0, 10.0, "TX", "A"),)]
    spark.createDataFrame(lines, "line string").write.parquet(str(tmp_path / "station_lines.parquet"))
    m = weather.wx_band_stddev_mean(spark, str(tmp_path)).collect()
    assert [(x["band"], x["days"], x["stddev_c"]) for x in m] == [("low", 1, 0.0)]
    wide = {str(x["obs_date"]): x["complete"] for x in weather.weather_daily_wide(spark, str(tmp_path)).collect()}
    assert wide == {"2017-01-01": False, "2017-01-02": False}


def test_growth_is_null_in_the_as_of_year(spark):
    a = spark.createDataFrame([(1, 10, 2017), (1, 20, 2017), (2, 10, 2015), (2, 16, 0), (3, 5, 0)],
                              "user_id long, grade_id int, year int")
    g = {r["user_id"]: (r["first_year"], r["growth"]) for r in climbing.growth_table(a, 2017).collect()}
    assert g[1] == (2017, None)
    assert g[2] == (2015, 3.0)
    assert g[3] == (None, None)


def test_layout_driven_fixed_width(spark):
    layout = spark.createDataFrame([(1, "A", 2), (3, "B", 1), (4, "C", 1)], "start int, name string, length int")
    lines = spark.createDataFrame([("07x",), ("1234",)], "line string")
    got = [tuple(r) for r in scan_fixed_width_layout(lines, layout, base=1, missing=-1.0).collect()]
    assert got == [(7.0, -1.0, -1.0), (12.0, 3.0, 4.0)]


def test_wettest_day_only_counts_rain(spark, tmp_path):
    rows = [
        ("US1", 20170101, "TMAX", 400, None, None, "S", None, 2017),
        ("US1", 20170102, "PRCP", 30, None, None, "S", None, 2017),
    ]
    _write(spark, tmp_path, "weather_obs", rows)
    spark.createDataFrame([(_station_line("US1", 30.0, -90.0, 10.0, "TX", "SAN A"),)], "line string").write.parquet(
        str(tmp_path / "station_lines.parquet")
    )
    r = weather.wx_max_rainfall(spark, str(tmp_path)).collect()[0]
    assert r["prcp_mm"] == 3.0
    assert weather.wx_station_count(spark, str(tmp_path), name_part="A").collect()[0]["matching"] == 1
