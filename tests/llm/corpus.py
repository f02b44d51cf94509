"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

SYLLABLES = {
    "aa": "th he in er an re on at en nd ti es or te of ed is it al ar".split(),
    "bb": "sch ung ein ich ü ß ge be ver keit au ie tz pf lich heit zu ö".split(),
    "cc": "ко ло ми на ст ра ве ть по ны же да".split(),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row count key label score guess keep_id group_size kept text_sha256 leaks weight epoch place "
    "n_tokens n_shingles component_id root cluster host path rating tokens _salt _lane"
).split()


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), TEXTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def to_string_array(*texts: str | None) -> pa.Array:
    return pa.array(texts, pa.string())


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select(df.columns[0], column).collect())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return sorted(connection.execute(sql).fetchall())
