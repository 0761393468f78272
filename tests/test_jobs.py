"""Write jobs: what they write reads back equal to the query results, and
they refuse to replace existing output unless asked to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lumenstat.plans import weather
from lumenstat.streaming import weather_load
from tests.conftest import assert_same_rows, sf_dir


def test_clean_daily_job_round_trip(spark, tmp_path):
    folder = sf_dir("0.01").replace("sf0.01", "odd")
    out = str(tmp_path / "out")
    weather.write_clean_daily(spark, folder, out)
    back = spark.read.parquet(f"{out}/clean").select(*weather.CLEAN_COLUMNS)
    assert_same_rows(back.toPandas(), weather.weather_ingest_daily(spark, folder).toPandas())
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where((F.col("value") != -9999) & F.col("qflag").isNull()).count() == 0
    with pytest.raises(Exception):
        weather.write_clean_daily(spark, folder, out)
    weather.write_clean_daily(spark, folder, out, mode="overwrite")


def test_stream_quarantine_counts_each_batch_once(spark, tmp_path):
    folder = sf_dir("0.01").replace("sf0.01", "odd")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    obs = weather.load(spark, folder, "weather_obs")
    obs.coalesce(1).write.parquet(f"{landing}/all")
    weather_load.run_until_caught_up(spark, landing, state)
    # a re-run of batch 0, as after a failure before its commit
    weather_load._merge_batch(spark.read.parquet(f"{landing}/all"), 0, state)
    q = weather_load.read_quarantine(spark, state)
    assert q.count() == weather.quarantined_observations(obs).count()
    assert_same_rows(weather_load.read_clean_table(spark, state).toPandas(), weather.weather_ingest_daily(spark, folder).toPandas())
