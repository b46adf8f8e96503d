"""Helpers for small test corpora. All data is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

TEXTS_SCHEMA = "doc_id bigint, text string"


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), TEXTS_SCHEMA).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne ru sa te vo"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
