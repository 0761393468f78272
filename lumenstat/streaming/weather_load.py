"""Incremental load of yearly weather observation files with Structured
Streaming.

Yearly files land in a folder as they are published; each one may add late
rows for earlier years or revise (station, date, element) keys already
loaded.  The stream reads new files with an explicit schema and hands each
micro-batch to :func:`_merge_batch`, which

* writes the batch's quality-failed rows to ``quarantine/batch=<id>``;
* reduces the batch's good rows to one version per key (largest file year)
  and writes them to ``log/batch=<id>``.

Both writes only append, tagged with the batch id (and the quarantine with an
attempt id).  A batch re-run after a failure (Structured Streaming re-runs
the last uncommitted batch with the same id) adds an identical second copy,
which the readers fold away: versions merge by the same largest-file-year
rule, and the quarantine reader keeps one attempt per batch.
The stream's checkpoint records which files were consumed, so a restarted
query resumes where it stopped.

The clean table is read from the log by keeping, per key, the version with
the largest file year (:func:`read_clean_table`).  That choice is commutative
and idempotent, so replaying a file, restarting at any point or splitting
files differently all converge to the same table as the batch job
:func:`lumenstat.plans.weather.weather_ingest_daily` over the same rows.
:func:`compact` writes that table out as a plain year-partitioned snapshot.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenstat.plans.weather import CLEAN_COLUMNS, clean_observations, good_observations, quarantined_observations
from lumenstat.tables import SCHEMAS

RAW_COLUMNS = [f.name for f in SCHEMAS["weather_obs"].fields]


def _paths(state_dir: str) -> dict[str, str]:
    return {
        "log": os.path.join(state_dir, "log"),
        "quarantine": os.path.join(state_dir, "quarantine"),
        "checkpoint": os.path.join(state_dir, "checkpoint"),
    }


def _merge_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    p = _paths(state_dir)
    attempt = uuid.uuid4().hex
    # appends only: a re-run of the batch adds a second, identical attempt,
    # which the readers fold away, so nothing written earlier is removed
    quarantined_observations(batch).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(
        os.path.join(p["quarantine"], f"batch={batch_id}")
    )
    version = F.struct("file_year", "value", "mflag", "sflag", "obs_time")
    kept = (
        good_observations(batch)
        .groupBy("obs_date", "station", "element")
        .agg(F.max(version).alias("_v"))
        .select(
            "station", "obs_date", "element", "_v.value", "_v.mflag", "_v.sflag", "_v.obs_time", "_v.file_year",
            F.lit(None).cast("string").alias("qflag"),
        )
    )
    kept.write.mode("append").parquet(os.path.join(p["log"], f"batch={batch_id}"))


def start_incremental_load(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int | None = None):
    """Start the stream over ``landing_dir``; returns the StreamingQuery.

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch
    (no cap by default: the merge does not depend on how files are grouped),
    with the trigger that processes everything available and then stops.
    """
    reader = spark.readStream.schema(SCHEMAS["weather_obs"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = (
        reader
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, bid: _merge_batch(df, bid, state_dir))
        .option("checkpointLocation", _paths(state_dir)["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(spark: SparkSession, landing_dir: str, state_dir: str,
                        files_per_batch: int | None = None) -> None:
    """Process every file now in ``landing_dir`` and return."""
    q = start_incremental_load(spark, landing_dir, state_dir, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_clean_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The clean daily table as of the last committed batch."""
    log = _paths(state_dir)["log"]
    schema = SCHEMAS["weather_obs"]
    try:
        # at any depth: earlier versions wrote a folder for each year
        rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(os.path.join(log, "batch=*"))
    except Exception as exc:  # no batch committed yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        rows = spark.createDataFrame([], schema)
    return clean_observations(rows.select(*RAW_COLUMNS)).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quality-failed rows, each batch counted once even if it was re-run:
    of several committed attempts of a batch only the first is kept."""
    q = _paths(state_dir)["quarantine"]
    # a new schema: StructType.add would change the shared one in place
    schema = T.StructType([*SCHEMAS["weather_obs"].fields, T.StructField("attempt", T.StringType(), True)])
    rows = spark.read.schema(schema).option("basePath", q).parquet(os.path.join(q, "batch=*"))
    first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["batch", "attempt"], "left_semi").select(*RAW_COLUMNS)


def compact(spark: SparkSession, state_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the current clean table as a year-partitioned snapshot."""
    read_clean_table(spark, state_dir).write.mode(mode).partitionBy("year").parquet(out_dir)


def weather_incremental_load(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Catch up on the landing folder, then return the clean table."""
    run_until_caught_up(spark, landing_dir, state_dir)
    return read_clean_table(spark, state_dir)
