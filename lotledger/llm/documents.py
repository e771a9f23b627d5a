"""Content-based document keys, and helpers for joining per-document decisions back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from lotledger.llm import bloom
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import broadcast_if_small, fits_broadcast

# Ids may be duplicated or null, so documents use a composite key of id and text digest.
DOCUMENT_KEY = ("doc_id", "digest")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest(), sanitized_text())


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join the materialised ``decisions`` table to ``docs`` on whichever ``DOCUMENT_KEY`` columns it has.

    The original columns are nested in a ``document`` struct to avoid name collisions. If the decisions are small enough
    to broadcast, no text is shuffled. Otherwise a Bloom filter selects the documents that may have a decision, and only
    those are shuffled. If the decisions exceed the filter's capacity, all documents are shuffled.
    """
    join_keys = [name for name in DOCUMENT_KEY if name in decisions.columns]
    keyed_docs = docs.select(struct("*").alias("document"), "doc_id", text_digest())
    lookup = broadcast_if_small(decisions, decisions)
    if fits_broadcast(decisions) or (n_decisions := decisions.count()) > bloom.CAPACITY:
        return join_null_safe(keyed_docs, lookup, join_keys, how)
    key_hash = xxhash64(
        *(col(name).cast(keyed_docs.schema[name].dataType) for name in join_keys)
    )
    might_match = bloom.BloomFilter(decisions, key_hash, n_decisions).passes(key_hash)
    joined = join_null_safe(keyed_docs.filter(might_match), lookup, join_keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(keyed_docs.filter(~might_match), True)
    )


def semi_join_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with the materialised table ``wanted``, preserving all document columns."""
    return join_decisions(docs, wanted, "left_semi").select("document.*")


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialised table ``excluded``, preserving all document columns."""
    return join_decisions(docs, excluded, "left_anti").select("document.*")
