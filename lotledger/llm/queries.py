"""Queries that run the operators with standard settings on the tables in a data directory.

Each query takes ``(spark, data_dir)``. Large outputs are reduced to digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from lotledger.llm import lexical_search
from lotledger.llm.byte_pairs import BytePairEncoding
from lotledger.llm.decontamination import find_contamination
from lotledger.llm.importance import select_by_quality
from lotledger.llm.jaccard import JaccardJoin
from lotledger.llm.language import UNDETERMINED, identify_languages, train_dictionaries
from lotledger.llm.neighbours import build_index
from lotledger.llm.repeated_lines import drop_repeated_lines
from lotledger.llm.secrets import SECRET_RULES, scan_secrets
from lotledger.llm.token_counts import count_tokens
from lotledger.operators.sizing import repartition_if_small
from lotledger.sinks.scratch import Scratch
from lotledger.sources.tables import TableCatalog

COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them and flagging the rest ``held_out``."""
    tables = TableCatalog(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    dictionaries = train_dictionaries(tables["documents"].filter(~held_out))
    return identify_languages(_load_documents(tables), dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        col("margin").alias("score"),
        (col("lang") == UNDETERMINED).alias("rejected"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret counts and spans per document, treating sources as owners and documents as repositories."""
    scanned = scan_secrets(
        _load_documents(TableCatalog(spark, data_dir)),
        Scratch(spark),
        owner="source",
        repository="doc_id",
    )
    high_confidence_kinds = [rule.name for rule in SECRET_RULES if rule.certain]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("matches", lambda match: match["kind"].isin(*kinds))

    def filter_by_verdict(verdict: str) -> Column:
        return F.filter("secrets", lambda secret: secret["verdict"] == verdict)

    def format_spans(matches: Column) -> Column:
        return array_join(
            transform(
                matches, lambda m: concat_ws(":", m["kind"], m["start"], m["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("matches")).alias("spans"),
        *(
            size(filter_by_verdict(verdict)).cast("bigint").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Starts with an empty cache."""
    scratch = Scratch(spark)
    model_path = resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    counts = count_tokens(
        _load_documents(TableCatalog(spark, data_dir)),
        model_path,
        f"{scratch.folder}/token_counts",
        scratch,
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark passages and summarize the matching items."""
    tables = TableCatalog(spark, data_dir)
    return find_contamination(
        _load_documents(tables), tables["benchmark"], Scratch(spark)
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    encoding = BytePairEncoding(
        spark, resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    return encoding.encode(_load_documents(TableCatalog(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(encoding.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    groups = JaccardJoin(Scratch(spark)).groups(
        _load_documents(TableCatalog(spark, data_dir))
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether it is sampled."""
    tables = TableCatalog(spark, data_dir)
    return select_by_quality(
        _load_documents(tables), tables["labels"], Scratch(spark)
    ).decisions.drop("digest")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = TableCatalog(spark, data_dir)["embeddings"]
    return build_index(vectors, Scratch(spark)).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in five or more documents, returning line counts and a digest of each remaining text."""
    return drop_repeated_lines(
        _load_documents(TableCatalog(spark, data_dir)), Scratch(spark)
    ).selectExpr(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(document.text, ''), 256) AS kept_sha256",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    tables = TableCatalog(spark, data_dir)
    index = lexical_search.build_index(
        _load_documents(tables), Scratch(spark), only_for=tables["benchmark"]
    )
    return index.search(tables["benchmark"], k=10)


def _load_documents(tables: TableCatalog) -> DataFrame:
    return repartition_if_small(tables["documents"], "doc_id")
