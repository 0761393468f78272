"""Citation records straight from XML files, and whole elements out of a record.

Files are cut into records at the closing tags by Spark's text reader, so one
large file spreads over many tasks, and a record that is cut off costs no
more than itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_xml_records(spark: SparkSession, paths: str | Sequence[str], tag: str = "MedlineCitation") -> DataFrame:
    """One row per ``tag`` element, as written: file_name, record_no (the
    part of the read that it closes) and record_xml.  An element that isn't closed
    before the next one opens is returned without its end; at the very end of a
    cut-off file it can't be told from a closed one."""
    end = f"</{tag}>"
    parts = spark.read.option("lineSep", end).text(paths).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.monotonically_increasing_id().alias("part"),
        # what comes before the first opening tag belongs to no record
        F.split("value", f"(?=<{tag}[\\s>])").alias("pieces"),
    )
    opened = parts.select("file_name", "part", "pieces", F.posexplode("pieces").alias("piece", "text")).where(
        F.col("text").rlike(f"^<{tag}[\\s>]")
    )
    closed = F.col("piece") == F.size("pieces") - 1
    return opened.select(
        "file_name",
        F.col("part").alias("record_no"),
        F.when(closed, F.concat("text", F.lit(end))).otherwise(F.col("text")).alias("record_xml"),
    )


def elements(record: Column | str, tag: str) -> Column:
    """Every ``tag`` element of a well-formed record as written, at any depth:
    ``array<string>``.  What stands in comments or CDATA sections is no element;
    of elements of that name inside one another, the innermost is taken."""
    unread = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
    attributes = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
    inside = rf"(?:[^<]++|{unread}|<(?!/?{tag}[\s/>]))*+"
    element = rf"<{tag}(?=[\s/>]){attributes}>(?:(?<=/>)|{inside}</{tag}\s*>)"
    found = F.regexp_extract_all(record, F.lit(f"(?s){unread}|{element}"), F.lit(0))
    return F.filter(found, lambda part: part.startswith(f"<{tag}"))
