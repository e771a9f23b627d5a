import hashlib
import math
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from lotledger.llm.importance import (
    fit_log_ratios,
    keep_selected,
    resample,
    select_by_quality,
)
from lotledger.llm.queries import quality_selection
from lotledger.llm.sampling import kth_largest
from tests.llm.corpus import collect_by_id, documents, get_executed_plan, generate_words

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_selection_agrees_with_held_out_labels(spark, scratch, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    selection = select_by_quality(
        docs_df.filter("text IS NOT NULL"), labels_df.filter("doc_id % 3 > 0"), scratch
    )
    held_out_df = selection.decisions.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    selection_rates = dict(
        held_out_df.groupBy("quality")
        .agg(avg(col("selected").cast("double")))
        .collect()
    )
    assert selection_rates[1] > 0.95
    assert selection_rates[0] < 0.25
    assert quality_selection(spark, data_dir).count() == docs_df.count()


def mixed(value):
    """Apply the SplitMix64 finaliser."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


@cache
def token_hash(token):
    return mixed(
        len(token)
        + sum(
            byte * mixed(position * GOLDEN_RATIO)
            for position, byte in enumerate(token, 1)
        )
    )


def compute_ngram_buckets(text):
    hashes = list(
        map(
            token_hash,
            re.findall(
                rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+", text.encode()
            ),
        )
    )
    tokens = [
        1 if token == previous else token
        for previous, token in pairwise([None, *hashes])
    ]
    bigrams = [
        mixed((2 * GOLDEN_RATIO + first) * GOLDEN_RATIO + second)
        for first, second in pairwise(tokens)
    ]
    return [ngram % 16_384 for ngram in tokens + bigrams]


def gumbel_noise(doc_id, text):
    state = 42
    for part in (
        bytes(4),
        doc_id.to_bytes(8, "little", signed=True),
        hashlib.sha256(text.encode()).digest(),
    ):
        state = xxhash.xxh64_intdigest(part, state)
    return -math.log(-math.log(((state >> 12) + 0.5) / 2**52))


def test_weights_and_selection_match_reference_implementation(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    features = {
        doc_id: buckets
        for doc_id, text in texts.items()
        if (buckets := compute_ngram_buckets(text or ""))
    }
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket
        for doc_id, buckets in features.items()
        if labels.get(doc_id) == 1
        for bucket in buckets
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((target_counts[bucket] + 20) / (count * scale + 20))
        for bucket, count in raw_counts.items()
    }
    log_weights = {
        doc_id: sum(map(log_ratios.get, buckets))
        for doc_id, buckets in features.items()
    }

    valid_labels = [
        quality
        for doc_id, quality in labels.items()
        if quality is not None and doc_id in texts
    ]
    fraction = sum(valid_labels) / len(valid_labels)
    fraction += math.sqrt(
        fraction * (1 - fraction) * (1 / len(valid_labels) - 1 / len(texts))
    )
    ranked_ids = sorted(
        log_weights,
        key=lambda doc_id: -log_weights[doc_id] - gumbel_noise(doc_id, texts[doc_id]),
    )
    actual = quality_selection(spark, data_dir).collect()
    assert {
        row.doc_id: row.log_weight for row in actual if row.log_weight is not None
    } == pytest.approx(log_weights)
    assert {row.doc_id for row in actual if row.selected} == set(
        ranked_ids[: math.ceil(fraction * len(ranked_ids))]
    )


def test_documents_are_sampled_in_proportion_to_weight(spark, scratch):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'good', 'poor') AS text"
    )
    log_ratios = fit_log_ratios(
        docs_df, docs_df.filter("doc_id % 2 = 0 OR doc_id % 6 = 1")
    )
    decisions_df = resample(docs_df, log_ratios, 0.05, scratch).decisions
    log_weights = sorted(
        row[0] for row in decisions_df.select("log_weight").distinct().collect()
    )
    assert log_weights == pytest.approx([math.log(0.5), math.log(1.5)], abs=0.01)
    selected_ids = {row.doc_id for row in decisions_df.filter("selected").collect()}
    assert len(selected_ids) == 3000
    assert sum(doc_id % 2 == 0 for doc_id in selected_ids) / 3000 == pytest.approx(
        0.745, abs=0.03
    )

    def resample_ids(df, seed):
        return {
            row.doc_id
            for row in keep_selected(
                df, resample(df, log_ratios, 0.05, scratch, seed)
            ).collect()
        }

    assert (
        resample_ids(docs_df.repartition(3), seed=0)
        == selected_ids
        != resample_ids(docs_df, seed=1)
    )


def test_handles_edge_case_rows(spark, scratch):
    high_quality_rows = [
        (seed, " ".join(generate_words(seed, 200, 50))) for seed in range(8)
    ]
    spam_row = (8, "BUY!! " * 300)
    long_row = (None, " ".join(generate_words(9, 300_000, 50)))
    docs_df = documents(
        spark,
        [
            *high_quality_rows,
            high_quality_rows[0],
            spam_row,
            spam_row,
            long_row,
            (10, None),
            (11, " "),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            *((seed, 1) for seed in range(7)),
            (0, 0),
            (7, None),
            (8, 0),
            (None, 1),
            (99, 0),
        ],
    )
    log_ratios = fit_log_ratios(docs_df, labels_df.filter("quality = 1"), buckets=256)
    selection = resample(
        docs_df.filter("doc_id IS NOT NULL"), log_ratios, 9 / 11, scratch
    )
    selected_df = keep_selected(docs_df.filter("doc_id IS NOT NULL"), selection)
    assert "Exchange" not in get_executed_plan(selected_df)
    assert selected_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in selected_df.collect()) == [
        high_quality_rows[0],
        *high_quality_rows,
    ]

    decisions_by_id = collect_by_id(
        select_by_quality(docs_df, labels_df, scratch).decisions
    )
    assert math.isfinite(decisions_by_id[None].log_weight)
    assert [decisions_by_id[doc_id][2:] for doc_id in (10, 11)] == [
        (None, None, False)
    ] * 2


def test_selects_all_rows_tied_at_cutoff(spark, scratch):
    selection = resample(
        documents(spark, [(1, "same")] * 4), np.zeros(16), 0.25, scratch
    )
    assert [row.selected for row in selection.decisions.collect()] == [True] * 4


def test_empty_tables(spark, scratch):
    empty_selection = select_by_quality(
        documents(spark, []), make_labels_df(spark, [(1, 1)]), scratch
    )
    assert (
        empty_selection.decisions.count()
        == keep_selected(documents(spark, [(1, "a")]), empty_selection).count()
        == 0
    )
    selection = select_by_quality(
        documents(spark, [(1, "a"), (2, "b c")]), make_labels_df(spark, []), scratch
    )
    assert [
        (row.log_weight, row.selected) for row in selection.decisions.collect()
    ] == [(0, True)] * 2


@pytest.mark.parametrize("k", [1, 2, 250, 503, 600])
def test_radix_selection_matches_sorting(spark, k):
    rng = random.Random(k)
    values = [
        2**63 - 1,
        -(2**63),
        0,
        *(rng.randrange(-(2**bits), 2**bits) for bits in (2, 18, 40, 62, 62) * 100),
    ]
    values_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "value bigint"
    ).coalesce(2)
    assert kth_largest(values_df, "value", k) == sorted(values, reverse=True)[:k][-1]
