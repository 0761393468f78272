"""Write pages as WARC archives without storing a payload twice.

Pages are grouped by the digest of their payload: the one with the largest id
keeps the payload in a response record; the others become revisit records that
refer to it.  Archives are text files of Spark's own writer, so they can go to
any store and a failed task leaves nothing behind: a WARC record ends with two
line breaks, which is the writer's line separator.

Archives are read as a stream, so a task holds a record at a time, however
large the file.  Reading goes by the records' own lengths, so a payload may hold
anything, the record separator included.  Revisits are resolved by a join with
the responses.

Rules for odd rows: a null page has an empty payload; payloads shorter than
``min_revisit_bytes`` are always stored; rows that repeat the ``page_id`` that
keeps a payload are responses too; a page without an id is read back without one,
and keeps its payload only if no page with an id shares it; a page without a url is
stored under ``urn:page:<id>``; a very long page is one record; an empty table
gives an empty archive; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.slices import slices
from lumenstat.session import cut_lineage

LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: Column) -> Column:
    return F.coalesce(F.concat(F.lit("urn:page:"), page_id.cast("string")), F.lit("urn:page"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<"), _urn(page_id), F.lit(">"))


def originals(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """``digest`` and ``original``, the page that keeps the payload, of every
    payload that several pages share."""
    payload = F.coalesce("html", F.lit(""))
    heads = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    return (
        heads.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )


def records(pages: DataFrame, date: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """``record``, the text of one WARC record per page."""
    payload = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(
        pages["page_id"], pages["url"], payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest")
    ).join(originals(pages, min_revisit_bytes), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", ""), _urn(F.col("page_id")))
    block = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    head = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.lit(date)),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(head, F.lit(LINE * 2), block).alias("record"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000,
                   records_per_file: int = 20_000) -> None:
    """Write gzip-compressed archives to the new folder ``path``."""
    (
        records(pages, date, min_revisit_bytes)
        .write.option("lineSep", LINE * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def parse_archive(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive,
    given as what stands between its record separators, in order."""
    separator = (LINE * 2).encode()
    fields: dict[str, str] | None = None
    block: list[bytes] = []
    missing = 0
    for piece in pieces:
        rest = piece + separator
        while rest:
            if fields is None:
                head, _, rest = rest.lstrip(LINE.encode()).partition(separator)
                if not head:
                    continue
                lines = head.decode("utf-8", "surrogatepass").split(LINE)
                fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                missing = int(fields["content-length"])
            else:
                block.append(rest[:missing])
                rest = rest[missing:]
                missing -= len(block[-1])
            if not missing:
                yield fields, b"".join(block)
                fields, block = None, []
    if fields is not None:
        raise ValueError("the archive ends inside a record")


def _page(record_id: str | None) -> str | None:
    return record_id[len("<urn:page:") : -1] if record_id and record_id != "<urn:page>" else None


_FIELDS = {
    "page_id": pa.string(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    "record_type": pa.string(), "refers_to": pa.string(), "html": pa.string(),
}
_ROWS, _BYTES = 10_000, 1 << 24  # a batch ends at either


def read_archives(spark: SparkSession, path: str, id_type: str = "bigint", with_text: bool = False) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``; and ``html`` if
    ``with_text``.  Length and text of a revisit are those of its response.
    Digests of stored payloads are computed anew and must match the header.
    Archives are parsed once, into the checkpoint folder."""
    schema = pa.schema(list(_FIELDS.items()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for part in slices(batches, "value") for piece in part.column("value").to_pylist())
        rows, held = [], 0
        for fields, block in parse_archive(pieces):
            digest, stored = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "response"
            if stored and hashlib.sha1(block).hexdigest() != digest:
                raise ValueError(f"payload and digest of {fields['warc-record-id']} differ")
            text = block.decode("utf-8", "surrogatepass") if with_text and stored else None
            rows.append((
                _page(fields["warc-record-id"]), fields["warc-target-uri"], len(block) if stored else None, digest,
                fields["warc-type"], _page(fields.get("warc-refers-to")), text,
            ))
            held += len(text or "")
            if len(rows) == _ROWS or held > _BYTES:
                yield pa.RecordBatch.from_pylist([dict(zip(_FIELDS, row, strict=True)) for row in rows], schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(_FIELDS, row, strict=True)) for row in rows], schema)

    # a compressed file is never split, so its pieces reach one task in order
    pieces = spark.read.option("lineSep", LINE * 2).option("pathGlobFilter", "*.gz").schema("value string").text(path)
    found = cut_lineage(
        pieces.select(F.col("value").cast("binary").alias("value"))
        .mapInArrow(parse, ", ".join(f"{n} {'bigint' if t == pa.int64() else 'string'}" for n, t in _FIELDS.items()))
        .withColumns({"page_id": F.col("page_id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type)})
    )
    wanted = [n for n in _FIELDS if with_text or n != "html"]
    responses = found.where("record_type = 'response'").select(*wanted)
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "html")
    source = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes", *wanted[6:])
    resolved = revisits.join(source.dropDuplicates(["refers_to", "payload_digest"]), ["refers_to", "payload_digest"], "left")
    return responses.unionByName(resolved.select(*wanted))
