import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotledger.llm import queries, ranking, statements
from lotledger.llm.lexical_search import Sketches, build_index
from tests.builders import table
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))

    def compute_bm25(query_terms: set[bytes], term_freqs: Counter) -> int:
        length_norm = 8 * (10 + 90 * term_freqs.total() * n_docs // n_terms)
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms & term_freqs.keys()
        )

    results = []
    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            {
                (-compute_bm25(query_terms, term_freqs), doc_id)
                for doc_id, term_freqs in doc_term_freqs
                if doc_id is not None
            }
        )[:k]
        results += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(top_k, 1)
            if negated_score < 0
        ]
    return results


def make_items_df(spark, rows: list[tuple]):
    return with_clashing_columns(table(spark, "item_id string, text string", rows))


@pytest.mark.parametrize(
    ("cells", "is_restricted", "block_bytes"), [(1024, True, 1 << 20), (3, False, 1500)]
)
def test_edge_cases_match_brute_force(
    spark, scratch, monkeypatch, cells, is_restricted, block_bytes
):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block_bytes)
    texts = [
        " ".join(["The", *generate_words(seed, 1 + seed % 60, vocabulary=300)])
        for seed in range(400)
    ] + EDGE_CASE_TEXTS
    docs = [
        *enumerate(texts),
        (None, texts[50]),
        (7, texts[7]),
        (8, texts[9]),
        (-1, " ".join(generate_words(1, 200_000))),
    ]
    docs += [(doc_id, texts[30]) for doc_id in range(1200, 1000, -1)]
    items = [
        (str(i), text)
        for i, text in enumerate(
            [*texts[:60:7], texts[30], "THE the", *EDGE_CASE_TEXTS]
        )
    ]
    items += [
        ("twice", "w1"),
        ("twice", "w2 w1"),
        (None, "w3"),
        ("absent", "nowhere"),
        ("long", docs[-201][1]),
    ]
    items_df = make_items_df(spark, items)
    index = build_index(
        documents(spark, docs), scratch, only_for=items_df if is_restricted else None
    )
    assert_same_rows(
        index.search(items_df, k=4, cells=cells).collect(),
        brute_force_search(docs, items, k=4),
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("a", "x")]), ([(1, "x")], []), ([(1, None)], [("a", "x")])],
)
def test_returns_empty_without_documents_terms_or_items(spark, scratch, docs, items):
    items_df = make_items_df(spark, items)
    assert (
        build_index(documents(spark, docs), scratch, only_for=items_df)
        .search(items_df)
        .collect()
        == []
    )


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark, scratch):
    index = build_index(
        spark.range(1000).selectExpr("id AS doc_id", "if(id = 5, 'a b', 'a') AS text"),
        scratch,
    )
    assert [
        row.doc_id
        for row in index.search(
            make_items_df(spark, [("x", "a b"), ("y", "a")])
        ).collect()
    ] == [5]


def test_upper_bounds_never_underestimate_and_prune_most_documents():
    rng = np.random.default_rng(1)
    n_docs = 3000
    terms_per_doc = 80
    vocabulary = rng.integers(-(2**63), 2**63 - 1, 4000)
    terms = np.concatenate(
        [rng.choice(vocabulary, terms_per_doc, replace=False) for _ in range(n_docs)]
    )
    sketches = Sketches(
        terms,
        rng.integers(1, 10**6, len(terms)),
        np.arange(n_docs + 1) * terms_per_doc,
        cells=1024,
    )
    for seed in range(10):
        query = np.sort(random.Random(seed).sample(list(vocabulary), 30)), rng.integers(
            1, 9000, 30
        )
        exact_scores = sketches.scores(np.arange(n_docs), *query)
        assert (sketches.upper_bounds(*query) >= exact_scores).all()
        candidates, _ = sketches.best(*query, k=10, floor=1)
        assert {*np.argsort(-exact_scores)[:10]} <= {*candidates} and len(
            candidates
        ) < n_docs / 10


def test_upper_bounds_for_long_query_use_bounded_memory():
    rng = np.random.default_rng(4)
    n_docs = 1000
    terms_per_doc = 20
    vocabulary = np.unique(rng.integers(-(2**63), 2**63 - 1, 50_000))
    terms = rng.choice(vocabulary, n_docs * terms_per_doc, replace=False)
    weights = rng.integers(1, 9000, len(vocabulary))
    sketches = Sketches(
        terms,
        rng.integers(1, 10**6, len(terms)),
        np.arange(n_docs + 1) * terms_per_doc,
        cells=1024,
    )
    tracemalloc.start()
    upper_bounds = sketches.upper_bounds(vocabulary, weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 32 << 20
    query_chunks = zip(
        np.array_split(vocabulary, 100), np.array_split(weights, 100), strict=True
    )
    assert (
        upper_bounds == sum(sketches.upper_bounds(*chunk) for chunk in query_chunks)
    ).all()
    assert (
        upper_bounds >= sketches.scores(np.arange(n_docs), vocabulary, weights)
    ).all()


def test_benchmark_search_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_search(spark, data_dir),
        data_dir,
        statements.BENCHMARK_SEARCH_SQL,
    )
