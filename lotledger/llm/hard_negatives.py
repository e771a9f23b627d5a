"""Hard negative mining from labelled embeddings for contrastive training.

A useful negative scores close to a positive, but not so close that it is probably mislabelled. Vectors are quantised
and scored exactly (see ``residues``), so results at the bounds of that score window are the same on every machine.

Anchors are broadcast in blocks, in one pass for positives and one for negatives. Each task multiplies tiles of bounded
size and emits only its top-k rows per window, which avoids shuffling all pairs or shuffling rows by label.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    forall,
    lit,
    size,
    struct,
)

from lotledger.llm.batches import map_partitions
from lotledger.llm.ranking import (
    TopKBuffer,
    top_k_mask,
    map_query_blocks,
    get_list_lengths,
    to_matrix,
    top_k,
)
from lotledger.llm.residues import OVERFLOW, compute_exact_inner_products
from lotledger.operators.joins import first_per_group
from lotledger.operators.sizing import repartition_if_small
from lotledger.sinks.scratch import Scratch

_PAIRS_PER_TILE = 1 << 18
_MAX_COMPONENT = float(np.finfo(np.float32).max)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scratch: Scratch,
    n_positives: int = 5,
    n_negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Each component is multiplied by ``scale`` (at most 4096) and rounded down. Rows are scored by inner product with the
    anchor and ranked by descending score, then ascending id. An anchor's positives are the top ``n_positives`` other
    rows with the same label. Each is paired with the top ``n_negatives`` rows that have a different label and a score
    within ``window_percent`` of the positive's, bounds inclusive. A positive scoring below zero thus has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows are dropped if the id, label or vector is null, or if any component is null or not finite in float32. Duplicate
    ids are resolved by keeping the smallest label, then the smallest vector. Vectors of any dimension are accepted,
    including zero and empty vectors, and are only compared with vectors of the same dimension. Pairs whose score
    overflows 64 bits are skipped. Other columns are ignored, and empty input produces empty output.

    Args:
        is_anchor: predicate on ``vec_id`` and ``label`` that selects the anchors.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) <= _MAX_COMPONENT)
    valid_vectors = (
        vectors.select(col("vec_id").cast("bigint"), "label", "embedding")
        .dropna()
        .filter(is_finite)
    )
    deduped_vectors = scratch.keep(
        first_per_group(valid_vectors, ["vec_id"], ["label", "embedding"])
    )

    def find_top_k_per_window(
        anchors: DataFrame, same_label: bool, k: int
    ) -> DataFrame:
        """Return the top ``k`` rows for each score range in an anchor's ``windows``."""
        select_candidates = partial(
            _select_candidates, same_label=same_label, k=k, scale=scale
        )
        window_type = anchors.schema["windows"].dataType.elementType.simpleString()
        schema = f"anchor_id bigint, window {window_type}, vec_id bigint, score bigint"

        def search_block(block: Broadcast) -> DataFrame:
            candidates = map_partitions(
                repartition_if_small(deduped_vectors, "vec_id"),
                partial(select_candidates, block=block),
                schema,
            )
            return top_k(
                candidates, ["anchor_id", "window"], [desc("score"), "vec_id"], k
            )

        return map_query_blocks(
            anchors,
            "vec_id",
            8 * size("embedding") + 32 * k * size("windows"),
            search_block,
            scratch,
        )

    full_range = array(
        struct(lit(OVERFLOW + 1).alias("low"), lit(-(OVERFLOW + 1)).alias("high"))
    )
    positives = find_top_k_per_window(
        deduped_vectors.filter(is_anchor).withColumn("windows", full_range),
        same_label=True,
        k=n_positives,
    )
    low, high = (
        col("score").cast("decimal(19)") * percent / 100 for percent in window_percent
    )
    bounds = (
        ceil(low).cast("bigint").alias("low"),
        floor(high).cast("bigint").alias("high"),
    )
    window = struct(*bounds, "vec_id", "score")
    windows = (
        positives.groupBy("anchor_id")
        .agg(collect_list(window).alias("windows"))
        .toDF("vec_id", "windows")
    )
    negatives = find_top_k_per_window(
        deduped_vectors.filter(is_anchor).join(windows, "vec_id"),
        same_label=False,
        k=n_negatives,
    )
    return negatives.selectExpr(
        "anchor_id",
        "window.vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "window.score AS positive_score",
        "score AS negative_score",
    )


def _select_candidates(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    same_label: bool,
    k: int,
    scale: int,
) -> Iterator[list]:
    """Yield the partition's top ``k`` candidates for each score window.

    A window's lower bound is raised to its ``k``-th best score so far, which prunes most candidates in later tiles.
    """
    anchors = block.value.combine_chunks()
    windows = pc.list_flatten(anchors["windows"]).combine_chunks()
    window_counts = get_list_lengths(anchors["windows"])
    window_offsets = np.cumsum(window_counts) - window_counts
    upper_bounds = windows.field("high").to_numpy()
    anchor_ids = np.asarray(anchors["vec_id"])
    anchor_labels = np.asarray(anchors["label"])
    top_k_buffer = TopKBuffer(windows.field("low").to_numpy(), k)

    def generate_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = np.asarray(batch["vec_id"])
        labels = np.asarray(batch["label"])
        for anchor_indices, vector_indices, scores in _score_tiles(
            anchors["embedding"], batch["embedding"], scale
        ):
            label_mask = (
                anchor_labels[anchor_indices, None] == labels[vector_indices]
            ) == same_label
            scores = np.where(
                label_mask & (anchor_ids[anchor_indices, None] != ids[vector_indices]),
                scores,
                OVERFLOW,
            )
            for position in range(window_counts[anchor_indices].max()):
                has_window = window_counts[anchor_indices] > position
                window_indices = window_offsets[anchor_indices[has_window]] + position
                window_scores = scores[has_window]
                window_scores[window_scores > upper_bounds[window_indices, None]] = (
                    OVERFLOW
                )
                selected = np.nonzero(
                    top_k_mask(window_scores, k)
                    & (window_scores >= top_k_buffer.floors[window_indices, None])
                )
                yield window_indices[selected[0]], ids[
                    vector_indices[selected[1]]
                ], window_scores[selected]

    for batch in batches:
        top_k_buffer.take_in(generate_candidates(batch))
    window_anchor_ids = np.repeat(anchor_ids, window_counts)
    yield [
        window_anchor_ids[top_k_buffer.lists],
        windows.take(top_k_buffer.lists),
        top_k_buffer.ids,
        top_k_buffer.scores,
    ]


def _score_tiles(
    anchors: pa.ChunkedArray, vectors: pa.Array, scale: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor indices, vector indices and score matrix for each tile of same-dimension embeddings."""
    anchor_dims = get_list_lengths(anchors)
    vector_dims = get_list_lengths(vectors)
    for dim in np.intersect1d(anchor_dims, vector_dims):
        anchor_indices = np.flatnonzero(anchor_dims == dim)
        vector_indices = np.flatnonzero(vector_dims == dim)
        quantised = np.floor(scale * to_matrix(vectors.take(vector_indices)))
        anchors_per_tile = max(_PAIRS_PER_TILE // len(vector_indices), 1)
        for tile_indices in np.split(
            anchor_indices,
            range(anchors_per_tile, len(anchor_indices), anchors_per_tile),
        ):
            yield tile_indices, vector_indices, compute_exact_inner_products(
                np.floor(scale * to_matrix(anchors.take(tile_indices))), quantised
            )
