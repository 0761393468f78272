"""Reports of the training-data operators over a folder of tables.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document, piece or page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm import (
    exact_dedup,
    fill_middle,
    language_id,
    mixing,
    near_join,
    packing,
    page_text,
    phrases,
    quality_model,
    quality_rules,
    token_ids,
    web_archive,
)
from lumenstat.session import ensure_checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies, and which copy stays."""
    return exact_dedup.mark_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return near_join.near_classes(_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; one fold of three is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language_id.dictionaries(language_id.sample_texts(docs.where(~held_out)))
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict for each document."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document; one fold of five is held out."""
    held_out = fold("doc_id", 5) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_documents(_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as archives in the shared checkpoint folder and report
    the records that are read back."""
    pages = _table(spark, data_dir, "pages")
    path = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    web_archive.write_archives(pages, path)
    return web_archive.read_archives(spark, path, pages.schema["page_id"].dataType.simpleString()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and rearranged for filling in its middle, with
    digests of the result and of the text restored from it."""
    cut = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the
    bytes decoded from them."""
    ranks = token_ids.read_ranks()
    encoded = token_ids.encode(_table(spark, data_dir, "documents"), ranks)
    return token_ids.decode(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
