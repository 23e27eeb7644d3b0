"""Helpers for building small test corpora and computing expected results."""

import os
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.literals import literal_rows
from tests.support import sort_rows

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "count row size taken group family bytes rank length start label place rows score found "
    "listed_id sections letters host weight _position _key_hash _range c0"
).split()

# Syllables for generating text in three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi na no sa shi ta to ya".split(),
    "bb": "ber ung sch ein keit lich ver zu ä ü".split(),
    "cc": "да не ко ра ст ов ий ны по че".split(),
}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`."""
    return literal_rows(spark, schema, rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one with a dot in its name."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b"])
    )


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    return len(
        re.findall(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def vocabulary_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sql_rows(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB query on the corpus tables in `folder` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return sort_rows(connection.execute(sql).fetchall())
