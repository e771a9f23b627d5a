"""Exact BM25 top-k search that prunes candidates using hashed max-sketches (Bruch et al., 2023).

A document's sketch has a fixed number of cells. Each term is hashed to two cells, and each cell stores the maximum
impact hashed to it. The smaller of a term's two cells is therefore at least the term's impact, and looking up a query's
terms gives an upper bound on the document's score. Documents are scored exactly in descending order of upper bound,
stopping once a bound falls below the current ``k``-th best score.

Queries are broadcast in blocks, so no documents or postings are shuffled, and a term that occurs in every document
costs no more than any other. Scores are integers, which makes the ranking reproducible.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    ln,
    size,
    sort_array,
    struct,
)

from lotledger.llm.batches import derive, map_partitions
from lotledger.llm.bloom import BloomFilter
from lotledger.llm.documents import sanitized_text
from lotledger.llm.ranking import TopKBuffer, map_query_blocks, top_k
from lotledger.llm.words import PUNCTUATION, WHITE_SPACE, WordTokenizer
from lotledger.operators.joins import join_null_safe
from lotledger.sinks.scratch import Scratch

# Tokens are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
TERM_TOKENIZER = WordTokenizer(WHITE_SPACE + PUNCTUATION)

_TERM_VECTOR_SCHEMA = "length bigint, terms array<bigint>, counts array<bigint>"
_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring for a corpus of ``n_docs`` non-empty documents and ``n_terms`` total tokens."""

    n_docs: int
    n_terms: int
    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(
        self, counts: np.ndarray, lengths: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return saturated term frequencies in millionths. ``doc_indices`` indexes ``lengths`` for each term count."""
        scaled_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in lengths.tolist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )
        return 1_000_000_000 * counts // (1000 * counts + length_norms[doc_indices])


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 search index, created by ``build_index``.

    Attributes:
        vectors: a materialized table of ``doc_id``, ``length``, distinct term hashes (``terms``) and their ``counts``.
    """

    vectors: DataFrame
    scoring: Bm25
    scratch: Scratch

    def search(self, queries: DataFrame, k: int = 10, cells: int = 1024) -> DataFrame:
        """Find the top ``k`` documents with a positive score for each of the ``queries`` (``item_id``, ``text``).

        Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by ascending id. Each query
        term counts once, with an IDF weight of 1000 ln((2N + 2) / (2df + 1)), rounded down.

        Rows with the same ``item_id``, including null, form one query. Queries are never truncated. A null or empty
        query returns no rows, as does any query against an empty index. Other columns are ignored.

        Args:
            cells: the sketch size. It affects how many documents are scored, but not the result.
        """
        rank_partition = partial(
            _rank_partition, scoring=self.scoring, k=k, cells=cells
        )
        searchable_docs = self.vectors.filter("doc_id IS NOT NULL AND size(terms) > 0")
        schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"

        def search_block(block: Broadcast) -> DataFrame:
            candidates = map_partitions(
                searchable_docs, partial(rank_partition, block=block), schema
            ).distinct()
            return top_k(candidates, ["item_id"], [desc("score"), "doc_id"], k)

        hits = map_query_blocks(
            self._weighted(queries),
            "item_id",
            16 * size("terms") + 64,
            search_block,
            self.scratch,
        )
        return hits.select("item_id", "rank", "doc_id", "score")

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's sorted terms and their IDF weights, dropping terms absent from the corpus."""
        query_terms = _explode_item_terms(queries)
        doc_frequencies = (
            self.vectors.select(explode("terms").alias("term")).groupBy("term").count()
        )
        idf = F.floor(
            1000 * ln(lit(2.0 * self.scoring.n_docs + 2) / (2 * col("count") + 1))
        ).alias("weight")
        terms_by_query = join_null_safe(
            query_terms, doc_frequencies, "term", "inner"
        ).groupBy("item_id")
        query_vectors = terms_by_query.agg(
            sort_array(collect_set(struct("term", idf))).alias("listed")
        )
        return query_vectors.selectExpr(
            "item_id", "listed.term AS terms", "listed.weight AS weights"
        )


def build_index(
    docs: DataFrame, scratch: Scratch, only_for: DataFrame | None = None, **scoring: int
) -> LexicalIndex:
    """Tokenize the full texts in a single pass and materialize their term frequency vectors.

    Every row counts towards the corpus statistics, including duplicates, unless its text is null or has no terms.
    Searches skip rows with a null id, and deduplicate hits with the same id and score. Other columns are ignored.

    Args:
        only_for: the queries to be run, if known in advance. Most terms that they do not contain are then dropped,
            which shrinks the index to a small fraction of the corpus.
        scoring: see ``Bm25``.
    """
    term_filter = None
    if only_for is not None:
        query_terms = scratch.keep(_explode_item_terms(only_for))
        term_filter = BloomFilter(query_terms, col("term"), query_terms.count())
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    vectors = scratch.keep(
        derive(
            texts,
            "text",
            partial(_build_term_vectors, wanted=term_filter),
            _TERM_VECTOR_SCHEMA,
        )
    )
    n_docs, n_terms = vectors.agg(count_if(col("length") > 0), F.sum("length")).first()
    return LexicalIndex(vectors, Bm25(n_docs, n_terms or 0, **scoring), scratch)


class Sketches:
    """Max-sketches for a batch of documents, stored with their exact term vectors.

    The ``terms`` and ``impacts`` of document ``i`` span ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(
        self, terms: np.ndarray, impacts: np.ndarray, offsets: np.ndarray, cells: int
    ):
        self._terms = terms
        self._impacts = impacts
        self._bounds = offsets
        self._maxima = np.zeros((cells, len(offsets) - 1), np.int32)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for cell in self._cells_of(terms):
            np.maximum.at(
                self._maxima.reshape(-1),
                cell * (len(offsets) - 1) + rows,
                impacts.astype(np.int32),
            )

    def upper_bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute an upper bound on every document's score for one query.

        Long queries are processed in chunks, so no lookup uses more memory than the sketches themselves.
        """
        score_bounds = np.zeros(self._maxima.shape[1], np.int64)
        chunk_size = len(self._maxima)
        for start in range(0, len(terms), chunk_size):
            first_cells, second_cells = self._cells_of(
                terms[start : start + chunk_size]
            )
            impact_bounds = np.minimum(
                self._maxima[first_cells], self._maxima[second_cells]
            )
            score_bounds += np.einsum(
                "t,td->d", weights[start : start + chunk_size], impact_bounds
            )
        return score_bounds

    def scores(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the documents at ``rows``, which must each have terms. ``terms`` must be sorted."""
        sizes = self._bounds[rows + 1] - self._bounds[rows]
        starts = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self._bounds[rows] - starts, sizes)
        positions = np.searchsorted(terms, self._terms[entries]) % len(terms)
        matched_weights = np.where(
            terms[positions] == self._terms[entries], weights[positions], 0
        )
        return np.add.reduceat(matched_weights * self._impacts[entries], starts)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned rows and their exact scores, including the top ``k`` that score at least ``floor``."""
        score_bounds = self.upper_bounds(terms, weights)
        rows = np.flatnonzero(score_bounds >= floor)
        rows = rows[np.argsort(-score_bounds[rows])]
        scores = np.empty(0, np.int64)
        while len(scores) < len(rows) and score_bounds[rows[len(scores)]] >= floor:
            scores = np.append(
                scores,
                self.scores(rows[len(scores) : 2 * len(scores) + k], terms, weights),
            )
            if len(scores) >= k:
                floor = max(floor, np.partition(scores, -k)[-k])
        return rows[: len(scores)], scores

    def _cells_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (terms & 0xFFFFFFFF) % len(self._maxima), (terms >> 32) % len(
            self._maxima
        )


def _explode_item_terms(queries: DataFrame) -> DataFrame:
    vectors = derive(
        queries.select("item_id", sanitized_text()),
        "text",
        _build_term_vectors,
        _TERM_VECTOR_SCHEMA,
    )
    return vectors.select("item_id", explode("terms").alias("term"))


def _build_term_vectors(texts: pa.Array, wanted: BloomFilter | None = None) -> list:
    tokens = TERM_TOKENIZER.split(texts)
    terms = tokens.hashes.view(np.int64)
    rows = np.repeat(np.arange(len(texts)), tokens.counts)
    if wanted:
        mask = wanted.admits(terms)
        terms, rows = terms[mask], rows[mask]
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    packed_keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    columns = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (vocabulary[packed_keys & 0xFFFFFFFF], counts)
    )
    return [tokens.counts, *columns]


def _rank_partition(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    scoring: Bm25,
    k: int,
    cells: int,
) -> Iterator[list]:
    """Yield the top ``k`` documents in a partition for each query in ``block``.

    Each query's score threshold carries over between chunks, so progressively fewer documents are scored.
    """
    queries = block.value
    chunk_size = max(_CELLS_PER_CHUNK // cells, 1)
    pairs = zip(queries["terms"], queries["weights"], strict=True)
    query_vectors = [
        (terms.values.to_numpy(), weights.values.to_numpy()) for terms, weights in pairs
    ]
    top_hits = TopKBuffer(np.ones(len(queries), np.int64), k)
    for docs in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        doc_ids, sizes = (
            docs["doc_id"].to_numpy(),
            docs["terms"].value_lengths().to_numpy(),
        )
        terms, counts = (
            docs[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        impacts = scoring.impacts(
            counts, docs["length"].to_numpy(), np.repeat(np.arange(len(docs)), sizes)
        )
        sketches = Sketches(terms, impacts, np.append(0, np.cumsum(sizes)), cells)
        hits = enumerate(
            sketches.best(*query, k, threshold)
            for query, threshold in zip(query_vectors, top_hits.floors, strict=True)
        )
        top_hits.take_in(
            (np.full(len(rows), query_idx), doc_ids[rows], scores)
            for query_idx, (rows, scores) in hits
        )
    yield [
        queries["item_id"].combine_chunks().take(top_hits.lists),
        top_hits.ids,
        top_hits.scores,
    ]
