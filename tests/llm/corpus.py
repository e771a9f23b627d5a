"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "digest",
    "document",
    "size",
    "count",
    "key",
    "set_id",
    "row_id",
    "family",
    "spans",
    "ids",
    "place",
    "last",
    "data",
    "selected",
    "margin",
    "n_tokens",
    "is_first",
    "redacted",
    "pattern",
    "verdict",
    "labels",
    "shard",
    "block",
    "length",
    "_has_key",
    "_other_doc_id",
    "with.dot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \n",
    "x",
    "123 456",
    "!!!",
    "a\x00b",
    "  two  spaces  ",
    "ends in a space ",
    "▁marked ▁ spaces",
    "Ünïcödé ſ K İ é",
    "日本語のテキスト、空白なし。",
    "😀 👩‍👩‍👧 🙂",
    "<s> </s> <unk> <|endoftext|>",
    "it's they're 'll ''s",
    "  \x1c\x85 \r\n",
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("other").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns that operators must ignore."""
    return with_clashing_columns(
        table(spark, f"doc_id bigint, text string{extra_schema}", rows).coalesce(2)
    )


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
