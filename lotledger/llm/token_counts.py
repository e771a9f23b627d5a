"""Cached token counting, so each distinct text is encoded only once per tokenizer."""

import hashlib
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from lotledger.llm.batches import derive
from lotledger.llm.documents import (
    DOCUMENT_KEY,
    semi_join_documents,
    text_digest,
    sanitized_text,
    without,
)
from lotledger.operators.joins import join_null_safe
from lotledger.sinks.folders import Location
from lotledger.sinks.scratch import Scratch

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_folder: str,
    scratch: Scratch,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, without special tokens or truncation.

    Text digests are joined to the cached counts. Cache misses are deduplicated, encoded and appended to the cache.
    The texts to encode are selected by a semi join on the misses or an anti join on the rest, whichever side is
    smaller, to limit shuffling with both a cold and a warm cache. Null text is treated as empty and has no tokens.
    Returns one row per input row regardless of text length; other columns are ignored.

    Args:
        tokenizer_path: a sentencepiece ``.model`` or a tokenizers ``.json`` file. Only needed on the driver.
        cache_folder: a Parquet table partitioned by a digest of the tokenizer file and library version. Duplicate
            cache entries are harmless.
        normalise: applied to each text before it is hashed, measured and encoded.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_path)
    if path.suffix not in _COUNTERS:
        raise ValueError(f"{path.name} is neither a .model nor a .json file.")
    model_bytes = path.read_bytes()
    counter_cls = _COUNTERS[path.suffix]
    partition_path = f"{cache_folder}/tokenizer={hashlib.sha256(counter_cls.library.encode() + model_bytes).hexdigest()}"

    def read_cache() -> DataFrame:
        if not Location(spark, partition_path).exists():
            return (
                spark.range(0)
                .selectExpr("CAST(NULL AS binary) AS digest", "id AS n_tokens")
                .limit(0)
            )
        return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)

    texts = docs.select(
        "doc_id", coalesce(normalise(sanitized_text()), lit("")).alias("text")
    )
    doc_sizes = scratch.keep(
        texts.select(
            "doc_id",
            text_digest(),
            octet_length("text").cast("bigint").alias("n_bytes"),
        )
    )
    unique_digests = doc_sizes.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_misses = scratch.keep(
        unique_digests.join(read_cache(), "digest", "left_anti")
    )
    if n_misses := cache_misses.count():
        if 2 * n_misses <= doc_sizes.count():
            uncached_texts = semi_join_documents(texts, cache_misses)
        else:
            keys_to_skip = join_null_safe(
                doc_sizes.select(*DOCUMENT_KEY), cache_misses, DOCUMENT_KEY, "left_anti"
            )
            uncached_texts = without(texts, scratch.keep(keys_to_skip))
        counter = counter_cls(spark.sparkContext.broadcast(model_bytes))
        new_counts = derive(
            uncached_texts.select(text_digest(), "text"),
            "text",
            counter.count,
            "n_tokens bigint",
        ).distinct()
        new_counts.write.mode("append").parquet(partition_path)
    cached_counts = (
        read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_null_safe(doc_sizes, cached_counts, "digest").drop("digest")


class _JsonCounter:
    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, model: Broadcast):
        self._model = model

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, texts: pa.Array) -> list[list[int]]:
        return [
            [
                len(self._tokenizer.encode(text, add_special_tokens=False))
                for text in texts.to_pylist()
            ]
        ]


class _SentencePieceCounter:
    """Token counter that memoizes per-word counts within a task when that provably matches whole-text encoding."""

    library = f"sentencepiece {sentencepiece.__version__}"

    # The model prepends a space to its input, which restores the one removed by this split.
    _FIRST_SPACE = re.compile(r"(?s) (?<=[^ ▁] )(?=.)")
    _REMEMBERED_CHARS = 4_000_000

    def __init__(self, model: Broadcast):
        self._model = model
        self._known: dict[str, int] = {}
        self._known_chars = 0

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.value)

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether normalization only marks spaces and no vocabulary piece crosses a word boundary."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        preserves_text = (
            self._processor.normalize(" A  \t\n\u00a0ﬁe\u0301 ")
            == "▁▁A▁▁\t\n\u00a0ﬁe\u0301▁"
        )
        return (
            preserves_text
            and "▁" in pieces
            and not any("▁" in piece.lstrip("▁") for piece in pieces)
        )

    def count(self, texts: pa.Array) -> list[list[int]]:
        if self._known_chars > self._REMEMBERED_CHARS:
            self._known, self._known_chars = {}, 0
        split = (
            self._FIRST_SPACE.split
            if self._words_are_independent
            else lambda text: [text]
        )
        parts_by_text = [split(text) for text in texts.to_pylist()]
        if uncached := list(
            set(chain.from_iterable(parts_by_text)).difference(self._known)
        ):
            self._known.update(
                zip(
                    uncached,
                    map(len, self._processor.encode(uncached, num_threads=1)),
                    strict=True,
                )
            )
            self._known_chars += sum(map(len, uncached))
        return [[sum(map(self._known.__getitem__, parts)) for parts in parts_by_text]]


_COUNTERS = {".model": _SentencePieceCounter, ".json": _JsonCounter}
