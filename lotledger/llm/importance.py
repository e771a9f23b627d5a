"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

The target texts and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top ``k``
samples ``k`` documents without replacement in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from lotledger.llm.batches import split_oversized_batch, derive, map_partitions
from lotledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    text_digest,
    sanitized_text,
)
from lotledger.llm.sampling import kth_largest
from lotledger.llm.words import PUNCTUATION, WHITE_SPACE, WordTokenizer, hash_ngrams
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import should_broadcast_keys
from lotledger.sinks.scratch import Scratch

# Preserve case and punctuation, because all-caps text and runs of symbols indicate low quality.
WORD_TOKENIZER = WordTokenizer(WHITE_SPACE, symbols=PUNCTUATION, fold_case=False)

# Sentinel for a token that repeats the previous one, so repetition maps to the same feature for every word.
_REPEAT_TOKEN_HASH = 1

_GUMBEL_KEY_SCALE = 2**24


@dataclass(frozen=True)
class ResampleResult:
    """Result of ``resample``.

    Attributes:
        decisions: each row's ``doc_id``, ``digest``, ``log_weight``, ``gumbel_key`` (log weight plus noise) and
            ``selected`` flag.
        cut_off: the lowest selected key as a fixed-point integer, or None if nothing is selected.
    """

    decisions: DataFrame
    log_ratios: Broadcast
    seed: int
    cut_off: int | None


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, buckets: int = 16_384, prior: float = 20.0
) -> np.ndarray:
    """Compute the log ratio of each n-gram bucket's probability in the target documents to that in all documents.

    Both models are counted over full texts in a single scan, and each task emits only its totals. ``prior`` is a
    pseudocount that smooths the ratios of rare buckets towards one. With no targets, all ratios are one.
    """
    targets = (
        target_ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("is_target", lit(True))
    )
    labelled_docs = _join_labels(docs.select("doc_id", sanitized_text()), targets)
    texts = labelled_docs.select("text", isnotnull("is_target").alias("is_target"))
    partial_counts = map_partitions(
        texts,
        partial(_count_features, buckets=buckets),
        "bucket int, raw bigint, target bigint",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts = totals["raw"].to_numpy()
    target_counts = totals["target"].to_numpy()
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(buckets)
    log_ratios[totals["bucket"].to_numpy()] = np.log(
        (target_counts + prior) / (expected_counts + prior)
    )
    return log_ratios


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    fraction: float,
    scratch: Scratch,
    seed: int = 0,
) -> ResampleResult:
    """Sample ``fraction`` of the documents by importance weight, rounding the sample size up.

    Null texts and texts without tokens have a null weight, are excluded from the count and are never selected. The
    noise is a hash of the seed, id and text, so sampling is deterministic. Duplicate rows tie, and all ties at the
    cut-off are selected. There is one decision per input row, regardless of text length. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    weighted_docs = derive(
        select_keyed_text(docs),
        "text",
        lambda texts: [_compute_log_weights(texts, model)],
        "log_weight double",
    )
    scored_docs = scratch.keep(
        weighted_docs.withColumn(
            "units", _compute_gumbel_key(col("log_weight"), col("digest"), seed)
        )
    )
    sample_size = math.ceil(
        round(fraction * scored_docs.filter("units IS NOT NULL").count(), 6)
    )
    cut_off = kth_largest(scored_docs, "units", sample_size) if sample_size else None
    gumbel_key = (col("units") / _GUMBEL_KEY_SCALE).alias("gumbel_key")
    is_selected = (col("units") >= cut_off).eqNullSafe(True).alias("selected")
    return ResampleResult(
        scored_docs.select(*DOCUMENT_KEY, "log_weight", gumbel_key, is_selected),
        model,
        seed,
        cut_off,
    )


def select_by_quality(
    docs: DataFrame, labels: DataFrame, scratch: Scratch, seed: int = 0
) -> ResampleResult:
    """Run ``resample``, targeting the documents with quality 1 in ``labels`` (``doc_id``, ``quality``).

    The sampling fraction is the estimated proportion of good documents plus one standard error, since dropping good
    text is worse than keeping bad text. Null labels and labels with no matching document are ignored. Conflicting
    labels for an id resolve to the highest. With no labels, every document that has tokens is selected.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    labelled_docs = _join_labels(docs.select("doc_id"), resolved_labels)
    n_docs, n_labelled, n_good = labelled_docs.agg(
        count("*"), count("is_good"), count_if("is_good")
    ).first()
    good_fraction = n_good / n_labelled if n_labelled else 1.0
    std_error = (
        math.sqrt(good_fraction * (1 - good_fraction) * (1 / n_labelled - 1 / n_docs))
        if n_labelled
        else 0.0
    )
    log_ratios = fit_log_ratios(docs, valid_labels.filter("quality = 1"))
    return resample(
        docs, log_ratios, min(good_fraction + std_error, 1.0), scratch, seed
    )


def keep_selected(docs: DataFrame, result: ResampleResult) -> DataFrame:
    """Filter ``docs`` to the rows selected by ``result``, preserving all columns.

    Each text is rescored and compared with the cut-off, so no join or shuffle is needed however many rows are
    rejected. This also works for documents that arrive after resampling.
    """
    model = result.log_ratios

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], pa.float64()),
                *(
                    _compute_log_weights(batch, model)
                    for batch in split_oversized_batch(texts)
                ),
            ]
        )

    log_weight = arrow_udf(score_texts, "double")(sanitized_text())
    return docs.filter(
        _compute_gumbel_key(log_weight, text_digest(), result.seed) >= result.cut_off
    )


def _compute_gumbel_key(log_weight: Column, digest: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", digest), 12) + 0.5
    ) / 2.0**52
    return floor((log_weight - log(-log(uniform))) * _GUMBEL_KEY_SCALE)


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``labels`` to ``docs`` on ``doc_id``, broadcasting the labels if they are small enough.

    Labels compress so well that file size is a poor estimate of broadcast size, so the rows are measured instead.
    """
    return join_null_safe(
        docs,
        broadcast(labels) if should_broadcast_keys(labels, docs) else labels,
        "doc_id",
    )


def _extract_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    words = WORD_TOKENIZER.split(texts)
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    same_text = row_indices[1:] == row_indices[:-1]
    token_hashes = words.hashes.copy()
    token_hashes[1:][
        same_text & (words.hashes[1:] == words.hashes[:-1])
    ] = _REPEAT_TOKEN_HASH
    ngram_hashes = np.concatenate(
        [token_hashes, hash_ngrams(token_hashes, 2)[same_text]]
    )
    return np.concatenate([row_indices, row_indices[1:][same_text]]), (
        ngram_hashes % np.uint64(buckets)
    ).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple]:
    raw_counts = np.zeros(buckets, np.int64)
    target_counts = np.zeros(buckets, np.int64)
    for batch in batches:
        row_indices, features = _extract_features(batch["text"], buckets)
        raw_counts += np.bincount(features, minlength=buckets)
        target_counts += np.bincount(
            features[batch["is_target"].to_numpy(zero_copy_only=False)[row_indices]],
            minlength=buckets,
        )
    nonempty_buckets = np.flatnonzero(raw_counts)
    yield nonempty_buckets, raw_counts[nonempty_buckets], target_counts[
        nonempty_buckets
    ]


def _compute_log_weights(texts: pa.Array, log_ratios: Broadcast) -> pa.Array:
    row_indices, features = _extract_features(texts, len(log_ratios.value))
    log_weights = np.bincount(row_indices, log_ratios.value[features], len(texts))
    return pa.array(
        log_weights,
        pa.float64(),
        mask=np.bincount(row_indices, minlength=len(texts)) == 0,
    )
