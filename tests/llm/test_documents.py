import pytest
from pyspark.sql.functions import xxhash64

from lotledger.llm import bloom
from lotledger.llm.documents import select_keyed_text, join_decisions
from lotledger.operators import sizing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000)
    hash_col = xxhash64("id")
    bloom_filter = bloom.BloomFilter(ids_df.filter("id < 20000"), hash_col, 20_000)
    n_true_positives, n_positives = (
        ids_df.filter(bloom_filter.passes(hash_col))
        .selectExpr("count_if(id < 20000)", "count(*)")
        .first()
    )
    assert 20_000 == n_true_positives <= n_positives < 20_100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_decisions_returns_same_rows_for_every_join_strategy(
    spark, scratch, monkeypatch, how
):
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            (0, "same id"),
        ],
    )
    decisions_df = scratch.keep(
        select_keyed_text(docs_df).filter("coalesce(doc_id % 3, 0) = 0").distinct()
    )

    def run_join(expect_bloom_filter):
        joined_df = join_decisions(docs_df, decisions_df, how)
        assert (
            "ArrowEvalPython" in get_executed_plan(joined_df)
        ) == expect_bloom_filter
        assert joined_df.select("document.*").dtypes == docs_df.dtypes
        return sorted(joined_df.collect(), key=repr)

    broadcast_rows = run_join(expect_bloom_filter=False)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    assert run_join(expect_bloom_filter=True) == broadcast_rows != []
    monkeypatch.setattr(bloom, "CAPACITY", 1)
    assert run_join(expect_bloom_filter=False) == broadcast_rows
