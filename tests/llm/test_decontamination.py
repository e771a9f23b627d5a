import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import bloom, decontamination
from lotledger.llm.decontamination import (
    WORD_TOKENIZER,
    drop_contaminated,
    find_contamination,
    winnow,
)
from lotledger.llm.queries import benchmark_overlap
from lotledger.llm.statements import BENCHMARK_OVERLAP_SQL
from lotledger.operators import sizing
from tests.expected import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(text, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def test_benchmark_overlap_matches_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), data_dir, BENCHMARK_OVERLAP_SQL
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_contamination_matches_brute_force(spark, scratch, monkeypatch, is_huge):
    """A benchmark too large for the Bloom filter or a broadcast join must give the same result."""
    if is_huge:
        monkeypatch.setattr(bloom, "_SLOT_BITS", 0)
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(3)
    passages = [
        generate_words(size, size, 6 if size > 4 else 60)
        for size in (1, 2, 3, 4, 7, 8, 12, 13, 14, 30, 60)
    ]
    passages += [["la"] * 20, passages[-1][10:40]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [(9, "Ünïcödé ſ"), (None, "two spaces"), (20, None), (21, "?!"), items[-1]]

    def join_random_excerpts():
        excerpts = (
            words[rng.randrange(3) : rng.randrange(70)]
            for words in rng.choices(passages, k=3)
        )
        return (
            rng.choice([" ", ", ", "\n"])
            .join(word for excerpt in excerpts for word in excerpt)
            .upper()
        )

    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 50_000) + passages[7]),
        *(join_random_excerpts() for _ in range(300)),
    ]
    actual = collect_by_id(
        find_contamination(
            documents(spark, enumerate(texts)), benchmark(spark, items), scratch
        )
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, matched_positions, item_ids) = actual[
            doc_id
        ], brute_force_contamination(text, items)
        assert [
            position for span in row.spans for position in range(*span)
        ] == matched_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert row.contaminated == (0 < n_words <= 20 * len(matched_positions))


def test_winnowing_selects_sparse_fingerprints_with_bounded_gaps():
    positions = np.unique(
        winnow(
            WORD_TOKENIZER.split(pa.array([" ".join(generate_words(4, 10_000))])),
            length=13,
        )[1]
    )
    assert len(positions) < 3000
    assert np.diff(positions).max() <= 6


def test_shared_prompt_match_is_extended_once_per_window(spark, scratch, monkeypatch):
    prompt = generate_words(1, 30)
    original_merge = decontamination._merge_places

    def merge_with_size_check(matches):
        assert max(matches.value_lengths().to_pylist()) <= 30 + 20 - 12
        return original_merge(matches)

    monkeypatch.setattr(decontamination, "_merge_places", merge_with_size_check)
    items = [
        (item_id, " ".join(prompt + generate_words(item_id + 2, 20)))
        for item_id in range(10_000)
    ]
    texts = [
        items[7][1],
        " ".join(generate_words(9, 20)),
        *(" ".join([*prompt, f"own{i}"]) for i in range(200)),
    ]
    contamination_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), scratch
    )
    counts_df = contamination_df.selectExpr("doc_id", "n_hit", "size(item_ids)")
    assert sorted(counts_df.collect()) == [
        (0, 50, 10_000),
        (1, 20, 1),
        *((doc_id, 30, 10_000) for doc_id in range(2, 202)),
    ]


def test_drops_only_rows_at_or_above_contamination_threshold(spark, scratch):
    passage = generate_words(5, 13)
    at_threshold, below_threshold = (
        " ".join(passage + generate_words(6, n_extra_words))
        for n_extra_words in (247, 248)
    )
    docs_df = documents(
        spark,
        [
            (1, at_threshold),
            (1, at_threshold),
            (1, below_threshold),
            (None, at_threshold),
            (None, None),
        ],
    )
    contamination_df = find_contamination(
        docs_df, benchmark(spark, [(1, " ".join(passage))]), scratch
    )
    clean_df = drop_contaminated(docs_df, contamination_df, scratch)
    assert clean_df.dtypes == docs_df.dtypes
    assert {row[:2] for row in clean_df.collect()} == {
        (1, below_threshold),
        (None, None),
    }


def test_empty_tables(spark, scratch):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")]), scratch
        ).count()
        == 0
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, []), scratch
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids, row.contaminated) == (
        2,
        0,
        [],
        [],
        False,
    )
