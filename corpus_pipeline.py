"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with
the columns of ``documents``; the last returns the packed pieces.  Stages are
written as Parquet and read back, so an executor lost later on costs no stage
that has ended.  A new run starts from the first stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lumenstat.llm import exact_dedup, language_id, mixing, near_join, packing
from lumenstat.session import ensure_checkpoint_dir


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    model = language_id.dictionaries(language_id.sample_texts(docs))
    found = language_id.identify(docs, model, keep=[docs[c].alias(f"column_{i}") for i, c in enumerate(docs.columns)])
    kept = found.where("accepted")
    return kept.select(*[kept[f"column_{i}"].alias(c) for i, c in enumerate(docs.columns)])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return near_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
