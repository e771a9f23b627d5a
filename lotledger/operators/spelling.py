"""Fuzzy string matching by exact edit distance, using equi-joins instead of a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    levenshtein,
    lit,
    md5,
    overlay,
    sequence,
    substr,
    unhex,
    when,
    xxhash64,
)

from lotledger.operators.joins import join_null_safe


def find_fuzzy_matches(
    df: DataFrame,
    value_col: str,
    reference_df: DataFrame,
    reference_col: str,
    block: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return all ``value_col`` and ``reference_col`` pairs with the same blocking key within ``max_distance`` edits.

    If a reference string is split into ``max_distance + 1`` segments, any match contains one of them unchanged near its
    original position (Li et al., "Pass-Join", VLDB 2011). Levenshtein distance is computed only for pairs that share
    such a segment, and is added as ``distance``. A pair that shares multiple segments is returned multiple times.
    """
    num_segments = max_distance + 1

    def hash_segment(
        text_col: str, length: Column, index: Column, shift: Column
    ) -> Column:
        start = floor(length * index / num_segments)
        end = floor(length * (index + 1) / num_segments)
        segment = substr(
            text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )
        return xxhash64(length, index, segment)

    reference_segments = reference_df.withColumn(
        "_number", explode(sequence(lit(0), lit(max_distance)))
    ).withColumn(
        "_piece",
        hash_segment(reference_col, F.length(reference_col), col("_number"), lit(0)),
    )
    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        f"struct({length_diff} AS _growth, {index} AS _number, {shift} AS _shift)"
        for length_diff in offsets
        for index in range(num_segments)
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    ]
    value_segments = df.selectExpr(
        "*", f"inline(array({', '.join(alignments)}))"
    ).withColumn(
        "_piece",
        hash_segment(
            value_col,
            F.length(value_col) - col("_growth"),
            col("_number"),
            col("_shift"),
        ),
    )
    probes = value_segments.select(*df.columns, "_piece")
    candidate_pairs = join_null_safe(
        probes, reference_segments.drop("_number"), ["_piece", *block], "inner"
    )
    scored_pairs = candidate_pairs.drop("_piece").withColumn(
        "distance", levenshtein(value_col, reference_col, max_distance)
    )
    return scored_pairs.filter(col("distance") >= 0)


def build_one_edit_edges(
    names: DataFrame, node_col: str, text_col: str, block: str
) -> DataFrame:
    """Build ``(node, other)`` edges connecting distinct names that share a blocking key and are one edit apart.

    Two names differ by a substitution if deleting the same position makes them equal, and by an insertion if deleting a
    character from one gives the other. Matching names are linked to their minimum node rather than pairwise, which
    gives the same connected components while bounding the edge count by the number of characters.
    """
    deleted_pos = col("_gap")
    variant = when(deleted_pos == 0, col(text_col)).otherwise(
        overlay(text_col, lit(""), deleted_pos, lit(1))
    )
    variants = names.withColumn(
        "_gap", explode(sequence(lit(0), F.length(text_col)))
    ).select(
        col(node_col).alias("node"),
        "_gap",
        unhex(md5(concat_ws("\t", block, variant))).alias("_variant"),
    )
    # Names are distinct, so a variant has at most one name per position and character, even if many projects share one.
    variant_window = Window.partitionBy("_variant")
    exact_match_node = F.min(when(deleted_pos == 0, col("node"))).over(variant_window)
    substitution_node = F.min("node").over(
        variant_window.orderBy("_gap").rangeBetween(0, 0)
    )
    edges = variants.select(
        "node", coalesce(exact_match_node, substitution_node).alias("other")
    )
    return edges.filter(col("node") != col("other")).distinct()
