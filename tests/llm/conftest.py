"""Small tables for the training-data operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

from tests.conftest import spark

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, alphabet: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture()
def documents(spark):
    def make(rows, extra: dict | None = None):
        full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        from pyspark.sql import functions as F

        return df.withColumns({k: F.lit(v) for k, v in (extra or {}).items()})

    return make
