"""Exact Jaccard similarity join on word shingles, using the size-aware algorithm (Deng, Tao and Li, SIGMOD 2018).

With shingles sorted by ascending global frequency, two similar sets share at least two shingles within short prefixes.
*Small* sets generate candidates by enumerating every two-shingle subset of their prefix. *Large* sets scan the posting
lists of their prefix. The size boundary between the two is chosen to minimize the estimated cost, and every candidate
pair is verified against the full sets.

Three optimizations shrink the join without losing matches. Identical sets are deduplicated. Sets with too many shingles
that occur in no other set are pruned. When only clusters are needed, near-duplicates are first linked to their most
representative members, so that comparisons within the resulting clusters can be skipped.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lotledger.llm.batches import derive, to_hash_list_array
from lotledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    sanitized_text,
    join_decisions,
    without,
)
from lotledger.llm.words import WHITE_SPACE, WordTokenizer, hash_ngrams
from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import broadcast_if_small
from lotledger.session import sql_settings
from lotledger.sinks.scratch import Scratch

# Splits on ASCII whitespace and lowercases A-Z.
WORD_TOKENIZER = WordTokenizer(WHITE_SPACE)

# Performance tuning only: these do not affect the results.
LONG_POSTING_LIST_THRESHOLD = 16
LEADERS_PER_SET = 3
POSTINGS_PER_BLOCK = 1024
# Relative cost: a subset row is shuffled three times, while a scanned posting list entry is only compared.
ENTRIES_PER_SUBSET = 20

# Every step materializes its output, so its shuffle files can be deleted immediately instead of accumulating.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    A text shorter than ``shingle_words`` words is treated as a single shingle. A text that is null or has no words
    produces an empty set and matches nothing, not even its own duplicates.

    Args:
        threshold: minimum similarity. Must exceed 0.5, which the two-shingle overlap requirement relies on.
        boundary: maximum size of a small set. Defaults to a cost-based estimate.
    """

    def __init__(
        self,
        scratch: Scratch,
        threshold: float = 0.75,
        shingle_words: int = 5,
        boundary: int | None = None,
    ):
        if not 0.5 < threshold <= 1:
            raise ValueError("The threshold must be above 0.5 and at most 1.")
        self._scratch = scratch
        self._shingle_words = shingle_words
        self._boundary = boundary
        self._shared, self._of = Fraction(str(threshold)).as_integer_ratio()
        # Maximum number of a set's shingles that can be missing from a matching set.
        self._slack = f"(size * {self._of - self._shared} DIV {self._of})"

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping and all similar pairs of distinct sets.

        The first DataFrame has each row's ``doc_id``, ``digest``, ``n_shingles`` and ``set_id``, which identical sets
        share. The second has ``set_id``, a higher ``other_id``, and their ``similarity``. It grows quadratically with
        the size of a near-duplicate cluster; ``groups`` avoids this.
        """
        members, links = self._join(docs, all_links=True)
        return (
            members.select(*DOCUMENT_KEY, col("size").alias("n_shingles"), "set_id"),
            links,
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``digest`` and ``n_shingles``, along with its connected component.

        ``group_size`` is the component's row count. ``component_id`` is its smallest id, null only if all ids are null.
        ``is_first`` flags the document with that id, breaking ties by lowest digest.
        """
        members, links = self._join(docs, all_links=False)
        clustered = join_null_safe(
            members, _assign_clusters(links, self._scratch), "set_id"
        ).withColumn("family", coalesce("family", "set_id"))
        sort_key = struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)
        clusters = clustered.groupBy("family").agg(
            F.min(sort_key).alias("first"), count("*").alias("group_size")
        )
        return join_null_safe(clustered, clusters, "family").select(
            *DOCUMENT_KEY,
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            "group_size",
            (sort_key == col("first")).alias("is_first"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per cluster, with all columns: its first document, or any one copy if that is duplicated."""
        duplicate_counts = (
            self.groups(docs)
            .filter("group_size > 1")
            .groupBy(*DOCUMENT_KEY, "is_first")
            .count()
        )
        keys_to_remove = self._scratch.keep(
            duplicate_counts.filter("NOT is_first OR count > 1")
        )
        first_copies = join_decisions(
            docs, self._scratch.keep(keys_to_remove.filter("is_first")), "left_semi"
        )
        return without(docs, keys_to_remove).union(
            first_copies.dropDuplicates(list(DOCUMENT_KEY)).select("document.*")
        )

    def _join(self, docs: DataFrame, all_links: bool) -> tuple[DataFrame, DataFrame]:
        spark = docs.sparkSession
        with sql_settings(spark, _SHUFFLE_CLEANUP_CONF), Scratch(spark) as scratch:
            members, eligible = self._screen(docs, scratch)
            sets = self._ordered_sets(docs, eligible, scratch)
            postings = self._prefix_postings(sets)
            leader_links = scratch.keep(
                self._verify(
                    _pair_with_leaders(postings.limit(0) if all_links else postings),
                    sets,
                )
            )
            clustered = join_null_safe(
                sets, _assign_clusters(leader_links, scratch), "set_id"
            )
            cross_cluster = scratch.keep(
                _filter_cross_cluster_postings(
                    self._prefix_postings(
                        clustered, "coalesce(family, set_id) AS family"
                    )
                )
            )
            boundary = (
                choose_size_boundary(cross_cluster)
                if self._boundary is None
                else self._boundary
            )
            candidates = scratch.keep(
                _find_small_set_pairs(cross_cluster, boundary).union(
                    _find_large_set_pairs(cross_cluster, boundary)
                )
            )
            return members, self._scratch.keep(
                leader_links.union(self._verify(candidates, sets))
            )

    def _screen(self, docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Assign each row a ``set_id``, and select one document for each set that could have a match.

        Corpus-wide frequencies are computed for only a fraction of the hash range. That fraction is 1.5 times the
        allowed mismatch ratio, which is enough to prune nearly every non-duplicate for having too many unique shingles.
        """
        counted_share = min(1.5 * (1 - self._shared / self._of), 1.0)
        summarize = partial(
            _summarize_shingle_sets,
            shingle_words=self._shingle_words,
            counted_share=counted_share,
        )
        summaries = derive(
            select_keyed_text(docs),
            "text",
            summarize,
            "size bigint, set_digest binary, counted array<bigint>",
        )
        with Scratch(docs.sparkSession) as staging:
            rows = staging.keep(
                summaries.withColumn("row_id", monotonically_increasing_id())
            )
            set_ids = (
                rows.filter("size > 0")
                .groupBy("set_digest")
                .agg(F.min("row_id").alias("set_id"))
            )
            members = self._scratch.keep(
                join_null_safe(rows, set_ids, "set_digest").select(
                    *DOCUMENT_KEY,
                    "size",
                    "row_id",
                    coalesce("set_id", "row_id").alias("set_id"),
                )
            )
            duplicates = broadcast_if_small(
                members.filter("row_id <> set_id").select("row_id"), members
            )
            sampled = rows.join(duplicates, "row_id", "left_anti").select(
                "row_id", explode("counted").alias("shingle")
            )
            frequencies = sampled.groupBy("shingle").agg(
                count("*").alias("n_sets"), F.min("row_id").alias("row_id")
            )
            unique_counts = (
                frequencies.filter("n_sets = 1")
                .groupBy("row_id")
                .agg(count("*").alias("own"))
            )
            distinct_sets = members.filter("size > 0 AND row_id = set_id").join(
                unique_counts, "row_id", "left"
            )
            eligible = distinct_sets.filter(
                f"coalesce(own, 0) <= {self._slack}"
            ).select(*DOCUMENT_KEY, "set_id")
            return members, scratch.keep(eligible)

    def _ordered_sets(
        self, docs: DataFrame, eligible: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return each set's ``size`` and the shingles ``shared`` with any other set, sorted by ascending frequency."""
        eligible_docs = join_decisions(
            docs.select("doc_id", "text"), eligible, "inner"
        ).select("set_id", "document.text")
        texts = eligible_docs.select("set_id", sanitized_text()).dropDuplicates(
            ["set_id"]
        )
        build_shingles = partial(
            _build_shingle_columns, shingle_words=self._shingle_words
        )
        with Scratch(docs.sparkSession) as staging:
            shingled = staging.keep(
                derive(
                    texts, "text", build_shingles, "size bigint, shingles array<bigint>"
                )
            )
            exploded = shingled.select(
                "set_id", "size", explode("shingles").alias("shingle")
            )
            frequencies = exploded.groupBy("shingle").count().filter("count > 1")
            sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
                "shingle"
            ].alias("shared")
            sets = (
                join_null_safe(exploded, frequencies, "shingle", "inner")
                .groupBy("set_id", "size")
                .agg(sorted_shingles)
            )
            return scratch.keep(sets.filter(f"size - size(shared) <= {self._slack}"))

    def _prefix_postings(self, sets: DataFrame, *extra_exprs: str) -> DataFrame:
        """Emit a posting for each shared shingle (``key``) that could be a matching pair's first or second in common.

        ``first_reach`` is the largest set size that can be matched using only that shingle and those after it.
        ``reach`` is the same bound, allowing for one earlier common shingle.
        """

        def max_match_size(overlap: str) -> Column:
            return expr(
                f"bigint({overlap}) * {self._of + self._shared} DIV {self._shared} - size"
            )

        prefix = f"slice(shared, 1, {self._slack} + 2 - (size - size(shared)))"
        prefixes = sets.selectExpr(
            "set_id",
            "size",
            *extra_exprs,
            "size(shared) AS n_shared",
            f"{prefix} AS prefix",
        )
        size_bounds = {
            "first_reach": max_match_size("n_shared - place"),
            "reach": max_match_size("n_shared - greatest(place - 1, 0)"),
        }
        return (
            prefixes.select("*", posexplode("prefix").alias("place", "key"))
            .withColumns(size_bounds)
            .drop("prefix")
        )

    def _verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        other_sets = sets.toDF("other_id", "other_size", "other_shared")
        joined = join_null_safe(
            join_null_safe(pairs, sets, "set_id"), other_sets, "other_id"
        )
        # Explode a single-element array so the optimizer does not recompute the intersection for each reference.
        overlap = explode(
            array(size(array_intersect("shared", "other_shared")).cast("bigint"))
        )
        union_size = "(size + other_size - common)"
        return (
            joined.withColumn("common", overlap)
            .filter(f"common * {self._of} >= {union_size} * {self._shared}")
            .selectExpr(
                "least(set_id, other_id) AS set_id",
                "greatest(set_id, other_id) AS other_id",
                f"common / {union_size} AS similarity",
            )
        )


def choose_size_boundary(postings: DataFrame) -> int:
    """Return the size boundary between small and large sets that minimizes the total estimated cost.

    A small set's cost depends on the subsets it enumerates, and a large set's on the posting list entries it scans.
    Sizes are bucketed in steps of about 20%, so only a few dozen rows are collected.
    """
    scan_cost = expr("if(is_outsider AND least_size <= first_reach, length - 1, 0)")
    set_stats = postings.groupBy("set_id", "size").agg(
        count("*").alias("n"), F.sum(scan_cost).alias("scanned")
    )
    cost_delta = expr(f"sum({ENTRIES_PER_SUBSET} * n * (n - 1) / 2 - scanned)")
    buckets = set_stats.groupBy(floor(log2("size") * 4)).agg(F.max("size"), cost_delta)
    sizes, cost_deltas = zip(
        (0, 0), *sorted(bucket[1:] for bucket in buckets.collect()), strict=True
    )
    return min(zip(accumulate(cost_deltas), sizes, strict=True))[1]


def _find_small_set_pairs(postings: DataFrame, boundary: int) -> DataFrame:
    """Find candidate pairs of small sets whose prefixes share a two-shingle subset."""
    prefix = sort_array(collect_list(struct("place", "key", "reach"))).alias("prefix")
    prefixes = (
        postings.filter(col("size") <= boundary)
        .groupBy("set_id", "family", "size")
        .agg(prefix)
    )
    second_shingles = prefixes.select(
        "*", posexplode("prefix").alias("before", "second")
    )
    subsets = second_shingles.withColumn(
        "first", explode(F.slice("prefix", 1, "before"))
    ).select(
        "set_id",
        "family",
        "size",
        xxhash64("first.key", "second.key").alias("key"),
        "second.reach",
    )
    return (
        _find_cooccurrences(_filter_cross_cluster_postings(subsets))
        .select("set_id", "other_id")
        .distinct()
    )


def _find_large_set_pairs(postings: DataFrame, boundary: int) -> DataFrame:
    """Find pairs with at least one large set that co-occur in the posting list of a possible first common shingle."""
    eligible = postings.filter(
        f"least_size <= first_reach AND greatest(size, first_reach) > {boundary}"
    )
    cooccurrences = _find_cooccurrences(
        eligible.withColumn("reach", col("first_reach"))
    )
    return (
        cooccurrences.filter(col("larger_size") > boundary)
        .select("set_id", "other_id")
        .distinct()
    )


def _filter_cross_cluster_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose posting list could contain a match from another cluster (``family``).

    Adds the list's ``length``, its minimum set size (``least_size``), the number of postings outside its largest
    cluster (``outsiders``), and whether this posting is one of them (``is_outsider``).
    """
    cluster_stats = postings.groupBy("key", "family").agg(
        count("*").alias("n"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    list_stats = cluster_stats.groupBy("key").agg(
        F.sum("n").alias("length"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(struct("n", "family"))["family"].alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    joined = join_null_safe(postings, list_stats.filter("outsiders > 0"), "key")
    eligible = joined.filter(
        "coalesce(least_size <= reach AND size <= most_reach, false)"
    )
    return eligible.selectExpr(
        "* EXCEPT (largest, most_reach)", "family <> largest AS is_outsider"
    )


def _find_cooccurrences(postings: DataFrame) -> DataFrame:
    """Emit one row per posting list for each pair of sets from different clusters within each other's size bounds.

    Only postings outside a list's largest cluster probe it, so pairs within that cluster cost nothing. Long lists are
    split into blocks on both sides of the join to limit skew.
    """

    def assign_blocks(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            f"(({name} - 1) DIV {POSTINGS_PER_BLOCK} + 1)"
            for name in (count_col, other_count_col)
        )
        return df.selectExpr(
            *("key", "set_id", "family", "size", "reach", "is_outsider"),
            f"pmod(xxhash64(set_id), {n_blocks}) AS block_of_{count_col}",
            f"explode(sequence(0, {n_other_blocks} - 1)) AS block_of_{other_count_col}",
        )

    probe_side = assign_blocks(
        postings.filter("is_outsider"), "outsiders", "length"
    ).alias("a")
    index_side = assign_blocks(postings, "length", "outsiders").alias("b")
    pairs = index_side.join(
        probe_side.hint("merge"), ["key", "block_of_outsiders", "block_of_length"]
    ).filter(
        "(NOT b.is_outsider OR a.family < b.family) AND a.size <= b.reach AND b.size <= a.reach"
    )
    return pairs.selectExpr(
        "least(a.set_id, b.set_id) AS set_id",
        "greatest(a.set_id, b.set_id) AS other_id",
        "greatest(a.size, b.size) AS larger_size",
    )


def _pair_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each set in a long posting list with the leaders it co-occurs with most often.

    A list's leader is the set with the smallest fraction of rarer shingles. Among near-duplicates, it is the original.
    """
    leader_key = struct(
        expr("(size - n_shared + place) / size"), "set_id", "size", "reach"
    )
    list_stats = postings.groupBy("key").agg(
        count("*").alias("length"), F.min(leader_key).alias("leader")
    )
    pairs = join_null_safe(
        postings, list_stats.filter(col("length") > LONG_POSTING_LIST_THRESHOLD), "key"
    ).filter(
        "coalesce(set_id <> leader.set_id AND size <= leader.reach AND leader.size <= reach, false)"
    )
    pair_counts = pairs.groupBy(
        "set_id", col("leader.set_id").alias("other_id")
    ).count()
    top_leaders = F.slice(
        sort_array(collect_list(struct("count", "other_id")), asc=False),
        1,
        LEADERS_PER_SET,
    )
    return pair_counts.groupBy("set_id").agg(
        explode(top_leaders["other_id"]).alias("other_id")
    )


def _assign_clusters(links: DataFrame, scratch: Scratch) -> DataFrame:
    edges = links.selectExpr("set_id AS node", "other_id AS other")
    return connected_components(edges, scratch).toDF("set_id", "family")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, in ascending order."""
    words = WORD_TOKENIZER.split(texts)
    ngrams = hash_ngrams(words.hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            shingles = np.sort(ngrams[start : end - shingle_words + 1])
            duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
            sets.append(
                np.delete(shingles, duplicate_indices)
                if len(duplicate_indices)
                else shingles
            )
        else:
            sets.append(hash_ngrams(words.hashes[start:end], max(end - start, 1)))
    return sets


def _build_shingle_columns(texts: pa.Array, shingle_words: int) -> tuple:
    sets = _build_shingle_sets(texts, shingle_words)
    return list(map(len, sets)), to_hash_list_array(sets)


def _summarize_shingle_sets(
    texts: pa.Array, shingle_words: int, counted_share: float
) -> tuple:
    sets = _build_shingle_sets(texts, shingle_words)
    hash_cutoff = np.uint64(min(int(counted_share * 2**64), 2**64 - 1))
    sampled = [shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets]
    return (
        list(map(len, sets)),
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        to_hash_list_array(sampled),
    )
