"""Preprocess raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns, regardless of their names. Text is never
truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, size, unhex

from lotledger.llm.byte_pairs import BytePairEncoding
from lotledger.llm.decontamination import drop_contaminated, find_contamination
from lotledger.llm.importance import keep_selected, select_by_quality
from lotledger.llm.jaccard import JaccardJoin
from lotledger.llm.queries import ENCODING_RANKS, resolve_tokenizer_path
from lotledger.llm.secrets import redact_secrets, scan_secrets
from lotledger.operators.sizing import repartition_if_small
from lotledger.sinks.scratch import Scratch
from lotledger.sources.tables import TableCatalog


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus towards the documents marked as high quality in ``labels``.

    Rows with null or blank text are dropped. Duplicates are kept or dropped together.
    """
    return keep_selected(
        docs,
        select_by_quality(docs, TableCatalog(spark, sf_dir)["labels"], Scratch(spark)),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. All rows with null or blank text are kept."""
    return JaccardJoin(Scratch(spark)).deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps with ``benchmark`` passages.

    Rows with null or blank text are kept. Duplicates are kept or dropped together.
    """
    scratch = Scratch(spark)
    return drop_contaminated(
        docs,
        find_contamination(docs, TableCatalog(spark, sf_dir)["benchmark"], scratch),
        scratch,
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example secrets that appear across many ``source`` values.

    All rows are kept, including duplicates, and null text stays null. If there is no ``source`` column, all rows are
    treated as coming from a single source.
    """
    scratch = Scratch(spark)
    docs_with_source = (
        docs if "source" in docs.columns else docs.withColumn("source", lit(""))
    )
    return redact_secrets(
        docs,
        scan_secrets(docs_with_source, scratch, owner="source", repository="doc_id"),
        scratch,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``ids`` and whether the IDs decode to the original text.

    Null and empty text produce no token IDs. Each duplicate produces its own output row.
    """
    encoding = BytePairEncoding(spark, resolve_tokenizer_path(ENCODING_RANKS))
    round_trips = unhex(sha2(encoding.decode("ids"), 256)) == col("digest")
    n_tokens = size("ids").cast("bigint")
    return encoding.encode(docs).select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("redact", redact),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    scratch = Scratch(spark)
    docs = repartition_if_small(TableCatalog(spark, sf_dir)["documents"], "doc_id")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
