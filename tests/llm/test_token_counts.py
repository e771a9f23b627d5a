import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import expr, lower

from lotledger.llm.queries import (
    COUNTING_MODEL,
    document_token_counts,
    resolve_tokenizer_path,
)
from lotledger.llm.token_counts import count_tokens
from lotledger.operators import sizing
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(COUNTING_MODEL)


@pytest.fixture(scope="module")
def library_count(model):
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    return lambda text: len(processor.encode(text or ""))


def test_token_counts_query_matches_sentencepiece(spark, data_dir, library_count):
    expected = {
        (
            doc.doc_id,
            len((doc.text or "").encode()),
            n_tokens := library_count(doc.text),
            n_tokens > 4096,
        )
        for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    assert set(document_token_counts(spark, data_dir).collect()) == expected


def test_edge_case_token_counts_match_sentencepiece(
    spark, scratch, tmp_path, model, library_count
):
    rng = random.Random(2)
    random_texts = (
        "".join(rng.choices([" ", " ", "▁", "\n", "the", "é", "😀", "."], k=30))
        for _ in range(500)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 100,
        " ".join(generate_words(1, 200_000)),
        *random_texts,
    ]
    counts = collect_by_id(
        count_tokens(documents(spark, enumerate(texts)), model, str(tmp_path), scratch)
    )
    assert [counts[doc_id].n_tokens for doc_id in range(len(texts))] == list(
        map(library_count, texts)
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, scratch, tmp_path, model
):
    cache_path = str(tmp_path / "cache")
    docs_df = documents(
        spark,
        [(1, "one"), (1, "one"), (None, "one"), (2, None), (3, ""), (None, "no id")],
    )
    assert count_tokens(docs_df, model, cache_path, scratch).count() == 6
    assert spark.read.parquet(cache_path).count() == 3

    fake_cache_path = str(tmp_path / "forged")
    spark.read.parquet(cache_path).withColumn("n_tokens", expr("99L")).write.parquet(
        fake_cache_path, partitionBy="tokenizer"
    )
    counts_df = count_tokens(
        documents(spark, [(1, "ONE"), (2, "two")]),
        model,
        fake_cache_path,
        scratch,
        normalise=lower,
    )
    assert sorted(counts_df.collect()) == [(1, 3, 99), (2, 3, 1)]
    assert spark.read.parquet(fake_cache_path).count() == 4


@pytest.mark.parametrize("n_cached", [10, 250])
def test_cold_and_warm_caches_above_broadcast_limit(
    spark, scratch, tmp_path, monkeypatch, model, library_count, n_cached
):
    rows = [
        (doc_id, " ".join(generate_words(doc_id % 300, 9))) for doc_id in range(400)
    ]
    count_tokens(documents(spark, rows[:n_cached]), model, str(tmp_path), scratch)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    counts = collect_by_id(
        count_tokens(documents(spark, rows), model, str(tmp_path), scratch)
    )
    assert [counts[doc_id].n_tokens for doc_id, _ in rows] == [
        library_count(text) for _, text in rows
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 300


def test_cache_is_isolated_per_tokenizer(spark, scratch, tmp_path, model):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    bpe_path = resolve_tokenizer_path("byte_bpe_50k.json")
    count_tokens(docs_df, model, str(tmp_path), scratch)
    counts = collect_by_id(count_tokens(docs_df, bpe_path, str(tmp_path), scratch))
    tokenizer = tokenizers.Tokenizer.from_file(bpe_path)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert counts[doc_id].n_tokens == len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(
    spark, scratch, tmp_path, model
):
    assert (
        count_tokens(documents(spark, []), model, str(tmp_path), scratch).count() == 0
    )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.tiktoken", str(tmp_path), scratch)
