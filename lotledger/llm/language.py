"""Compression-based language identification.

A text compresses best against a dictionary of its own language. Each dictionary lists one language's most frequent
words, which zstandard uses as raw content. Word lists work better than running text, where a foreign-language footer
in the dictionary would match in full.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    length,
    sort_array,
    struct,
    when,
)

from lotledger.llm.batches import derive
from lotledger.llm.documents import sanitized_text
from lotledger.llm.ranking import top_k
from lotledger.llm.sampling import sample_distinct
from lotledger.operators import sizing
from lotledger.sinks.scratch import Scratch

UNDETERMINED = "und"

# Languages differ in short substrings, so allow four-byte matches. Tables are sized to fit the default dictionaries.
_ZSTD_MATCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 3,
}
# Compress in independent frames, or a long text would act as its own dictionary and shrink the margins.
_FRAME_BYTES = 4096
# Without compressible padding, very short texts would be stored uncompressed, at the same size for every language.
_PADDING = bytes(64)


def train_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int = 1024,
    dictionary_bytes: int = 40_000,
) -> dict[str, bytes]:
    """Train one compression dictionary per ``lang`` from labelled ``text`` rows, for any number of languages.

    Rows with a null language or no letters are ignored. From the rest, ``texts_per_language`` distinct texts are
    sampled by hash and read in full. Words are ranked by document frequency within that sample.

    Args:
        dictionary_bytes: maximum size of each dictionary. All dictionaries are broadcast, so if their combined size
            would exceed the broadcast limit, each gets an equal share of that limit.
    """
    valid_docs = labelled_docs.select("lang", sanitized_text()).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    with Scratch(labelled_docs.sparkSession) as scratch:
        sample = sample_distinct(
            valid_docs, "text", "lang", texts_per_language, scratch
        )
        words = derive(
            sample, "text", _extract_distinct_words, "words array<binary>"
        ).select("lang", explode("words"))
        counts = scratch.keep(
            words.toDF("lang", "word").groupBy("lang", "word").count()
        )
        languages = sorted(
            lang for (lang,) in counts.select("lang").distinct().collect()
        )
        max_bytes = min(
            dictionary_bytes, sizing.BROADCAST_LIMIT_BYTES // max(len(languages), 1)
        )
        ranked = top_k(
            counts.filter(length("word") < max_bytes),
            ["lang"],
            [desc("count"), desc("word")],
            max_bytes // 2,
        )
        cumulative_bytes = F.sum(length("word") + 1).over(
            Window.partitionBy("lang").orderBy("rank")
        )
        # Put the most frequent words last, where back-references to them are cheapest.
        sorted_words = sort_array(
            collect_list(struct("count", col("word").cast("string").alias("word")))
        )["word"]
        top_words = (
            ranked.withColumn("filled", cumulative_bytes)
            .filter(col("filled") <= max_bytes)
            .groupBy("lang")
        )
        content_by_lang = dict(top_words.agg(array_join(sorted_words, " ")).collect())
    return {lang: content_by_lang.get(lang, "").encode() for lang in languages}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Compress each full text with every dictionary, and predict the language with the smallest compressed size.

    Returns ``doc_id`` and:

    * ``best_lang``: the predicted language, with ties broken alphabetically. It is ``und`` if the text is null or has
      no letters, or if there are no dictionaries.
    * ``margin``: the relative size reduction over the runner-up, from 0 to 1. It is 0 if ``best_lang`` is ``und`` or
      there is no runner-up.
    * ``lang``: ``best_lang``, or ``und`` if the margin is below ``min_margin``.

    Produces one output row per input row, including duplicates and texts of any length. Other columns are ignored.
    """
    predict = partial(
        _predict_languages,
        dictionaries=docs.sparkSession.sparkContext.broadcast(
            dict(sorted(dictionaries.items()))
        ),
    )
    predictions = derive(
        docs.select("doc_id", sanitized_text()),
        "text",
        predict,
        "best_lang string, margin double",
    )
    return predictions.withColumn(
        "lang",
        when(col("margin") >= min_margin, col("best_lang")).otherwise(UNDETERMINED),
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and strip digits and symbols, which carry no language signal."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*", " "
    )
    return normalized.cast(pa.binary()).to_pylist()


def _extract_distinct_words(texts: pa.Array) -> list[list]:
    return [[list(set(text.split())) for text in _normalize_texts(texts)]]


def _predict_languages(
    texts: pa.Array, dictionaries: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    languages = np.array(list(dictionaries.value), object)
    if not len(languages):
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    frames_per_text = [
        [
            text[start : start + _FRAME_BYTES] + _PADDING
            for start in range(0, len(text) or 1, _FRAME_BYTES)
        ]
        for text in _normalize_texts(texts)
    ]
    sizes = np.array(
        [
            _compute_compressed_sizes(frames_per_text, content)
            for content in dictionaries.value.values()
        ]
    ).T
    smallest_sizes = np.sort(sizes, axis=1)[:, :2]
    margins = 1 - smallest_sizes[:, 0] / smallest_sizes[:, -1]
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return (
        np.where(has_letter, languages[sizes.argmin(axis=1)], UNDETERMINED),
        margins * has_letter,
    )


def _compute_compressed_sizes(
    frames_per_text: list[list[bytes]], dictionary_content: bytes
) -> list[int]:
    """Return each text's compressed size under one dictionary.

    Only one compressor is built at a time, so memory use does not grow with the number of languages.
    """
    parameters = zstandard.ZstdCompressionParameters(
        window_log=20, write_content_size=False, **_ZSTD_MATCH_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return [
        sum(len(compressor.compress(frame)) for frame in frames)
        for frames in frames_per_text
    ]
