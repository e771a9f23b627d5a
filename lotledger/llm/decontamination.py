"""Benchmark contamination detection in training text using winnowing.

The minimum of every ``w`` consecutive ``k``-gram hashes is kept as a fingerprint (Schleimer, Wilkerson and Aiken,
2003), so two texts that share ``w + k - 1`` consecutive words also share a fingerprint within them. Documents and
benchmark items are joined on fingerprint, and each match is extended to the surrounding windows found in the benchmark.

Fingerprints and windows are deduplicated before the join, so a prompt shared by thousands of items costs the same as
a single item.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from lotledger.llm.batches import derive
from lotledger.llm.bloom import BloomFilter
from lotledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    sanitized_text,
    without,
)
from lotledger.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    WordTokenizer,
    TokenizedTexts,
    hash_ngrams,
)
from lotledger.operators.joins import join_null_safe, first_per_group
from lotledger.operators.sizing import broadcast_if_small
from lotledger.sinks.scratch import Scratch

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
WORD_TOKENIZER = WordTokenizer(WHITE_SPACE + PUNCTUATION)

_FINGERPRINT_TYPE = (
    "struct<fingerprint: bigint, length: bigint, first: bigint, windows: array<bigint>>"
)
_WINNOWED_SCHEMA = f"n_words bigint, prints array<{_FINGERPRINT_TYPE}>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    scratch: Scratch,
    window_words: int = 13,
    min_fraction: float = 0.05,
) -> DataFrame:
    """Find every occurrence in ``docs`` of a window from the benchmark ``items`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns ``doc_id``,
    ``digest`` and:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    * ``spans``: contiguous ranges of matched words, as word offsets with an exclusive ``end``;
    * ``item_ids``: the distinct ids of the matched items, as sorted strings. Items with a null id still match but are
      not listed. Rows with the same id count as one item;
    * ``contaminated``: whether at least one word matches and matches cover at least ``min_fraction`` of all words.

    Null and empty texts have no words and never match. Long texts are not truncated, and there is one output row per
    input row. The corpus is scanned once. Only candidate fingerprints are materialised or shuffled, never the text.
    """
    item_texts = items.select(col("item_id").cast("string"), sanitized_text())
    winnowed_items = derive(
        item_texts,
        "text",
        partial(_winnow_items, window_words=window_words),
        _WINNOWED_SCHEMA,
    )
    item_fingerprints = scratch.keep(winnowed_items.select("item_id", inline("prints")))
    item_windows = item_fingerprints.select(
        "fingerprint", explode("windows").alias("window"), "item_id"
    ).distinct()
    # Windows from the same set of items share an ``owners`` hash, so a passage's item ids are looked up only once.
    item_set_hash = bit_xor(xxhash64("item_id")).alias("owners")
    windows = scratch.keep(
        item_windows.groupBy("fingerprint", "window").agg(item_set_hash)
    )
    lengths, n_fingerprints = item_fingerprints.agg(
        collect_set("length"), count("*")
    ).first()
    winnow_docs = partial(
        _winnow_documents,
        lengths=lengths,
        wanted=BloomFilter(item_fingerprints, col("fingerprint"), n_fingerprints),
    )
    winnowed_docs = scratch.keep(
        derive(select_keyed_text(docs), "text", winnow_docs, _WINNOWED_SCHEMA)
    )

    candidates = winnowed_docs.filter("size(prints) > 0")
    fingerprints = windows.select("fingerprint").distinct()
    doc_fingerprints = candidates.dropDuplicates(["digest"]).select(
        "digest", inline("prints")
    )
    matches = join_null_safe(
        doc_fingerprints,
        broadcast_if_small(fingerprints, windows),
        "fingerprint",
        "left_semi",
    )
    doc_windows = matches.select(
        "digest",
        "fingerprint",
        "length",
        "first",
        posexplode("windows").alias("shift", "window"),
    )
    occurrences = join_null_safe(
        doc_windows,
        broadcast_if_small(windows, windows),
        ["fingerprint", "window"],
        "inner",
    )
    matches_by_digest = occurrences.groupBy("digest").agg(
        collect_list(expr("array(first + shift, first + shift + length)")).alias(
            "places"
        ),
        sort_array(collect_set("owners")).alias("owner_sets"),
    )
    spans = scratch.keep(
        derive(
            matches_by_digest,
            "places",
            _merge_places,
            f"n_hit bigint, spans {_SPANS_TYPE}",
        )
    )
    spans_with_items = join_null_safe(
        spans, _collect_item_ids(spans, windows, item_windows), "owner_sets"
    ).drop("owner_sets")

    clean_docs = winnowed_docs.filter("size(prints) = 0").select(
        *DOCUMENT_KEY, "n_words"
    )
    findings = join_null_safe(
        candidates.select(*DOCUMENT_KEY, "n_words"), spans_with_items, "digest"
    ).unionByName(clean_docs, True)
    threshold = Fraction(str(min_fraction))
    n_hit = coalesce("n_hit", lit(0))
    return findings.withColumns(
        {
            "n_hit": n_hit,
            "spans": coalesce("spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": (n_hit > 0)
            & (n_hit * threshold.denominator >= col("n_words") * threshold.numerator),
        }
    )


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flagged as contaminated, preserving all columns."""
    return without(
        docs, scratch.keep(findings.filter("contaminated").select(*DOCUMENT_KEY))
    )


def winnow(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, fingerprint position and fingerprint value of each ``length``-word window in a text.

    A 13-word window uses 8-grams, which rarely match by chance. About 2/7 of them become fingerprints.
    """
    starts = np.flatnonzero(words.room() >= length)
    if not len(starts):
        return starts, starts, starts
    ngram_size = length - length * 2 // 5
    ngram_hashes = hash_ngrams(words.hashes, ngram_size)
    positions = (
        starts
        + np.lib.stride_tricks.sliding_window_view(
            ngram_hashes, length - ngram_size + 1
        ).argmin(axis=1)[starts]
    )
    return starts, positions, ngram_hashes[positions].view(np.int64)


def _collect_item_ids(
    texts: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the sorted ``item_ids`` for each distinct ``owner_sets`` value in ``texts``."""
    representative_windows = first_per_group(windows, ["owners"], ["window"])
    set_members = join_null_safe(
        item_windows, representative_windows, ["fingerprint", "window"], "inner"
    ).select("owners", "item_id")
    lookup_keys = (
        texts.select("owner_sets")
        .distinct()
        .withColumn("owners", explode("owner_sets"))
    )
    grouped_items = lookup_keys.join(set_members, "owners").groupBy("owner_sets")
    return grouped_items.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _winnow_items(texts: pa.Array, window_words: int) -> list:
    words = WORD_TOKENIZER.split(texts)
    window_lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
    return _compute_fingerprints(
        words,
        np.unique(window_lengths).tolist(),
        lambda length, starts, _: window_lengths[starts] == length,
    )


def _winnow_documents(
    texts: pa.Array, lengths: Sequence[int], wanted: BloomFilter
) -> list:
    return _compute_fingerprints(
        WORD_TOKENIZER.split(texts),
        lengths,
        lambda _, __, fingerprints: wanted.admits(fingerprints),
    )


def _compute_fingerprints(
    words: TokenizedTexts, lengths: Sequence[int], predicate: Callable[..., np.ndarray]
) -> list:
    """Return each text's word count and the fingerprints that pass ``predicate``, with their source window hashes."""
    fingerprints_by_row: list[list[tuple]] = [[] for _ in words.counts]
    for length in lengths:
        starts, positions, fingerprints = winnow(words, length)
        selected = np.flatnonzero(predicate(length, starts, fingerprints))
        if not len(selected):
            continue
        window_hashes = (
            hash_ngrams(words.hashes, length)[starts[selected]].view(np.int64).tolist()
        )
        run_bounds = np.flatnonzero(np.diff(positions[selected], prepend=-1, append=-1))
        first_windows = selected[run_bounds[:-1]]
        rows = np.searchsorted(words.bounds, starts[first_windows], side="right") - 1
        columns = (
            rows,
            fingerprints[first_windows],
            starts[first_windows] - words.bounds[rows],
            run_bounds[:-1],
            run_bounds[1:],
        )
        for row, fingerprint, word_offset, run_start, run_end in zip(
            *(column.tolist() for column in columns), strict=True
        ):
            fingerprints_by_row[row].append(
                (fingerprint, length, word_offset, window_hashes[run_start:run_end])
            )
    return [words.counts, fingerprints_by_row]


def _merge_places(texts: pa.Array) -> list[tuple]:
    """Merge each text's overlapping or adjacent intervals, returning the covered word count and the merged spans."""

    def merge_intervals(intervals: pa.Array) -> tuple[int, list[tuple]]:
        starts, ends = np.sort(intervals.flatten().to_numpy().reshape(-1, 2), axis=0).T
        is_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, is_gap)]
        ends = ends[np.append(is_gap, True)]
        return int((ends - starts).sum()), list(
            zip(starts.tolist(), ends.tolist(), strict=True)
        )

    return list(
        zip(*(merge_intervals(intervals.values) for intervals in texts), strict=True)
    )
