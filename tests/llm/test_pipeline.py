import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

STAGES = dict(corpus_pipeline.STAGES)
EXTRA_COLUMNS = ", lang string, source string, n_chars bigint"


def rows_of(spark, id_text_pairs):
    return documents(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in id_text_pairs],
        EXTRA_COLUMNS,
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [" ".join(generate_words(seed, 300, 40)) for seed in range(12)]
    # The password is fake test data.
    texts = [
        *clean_texts[:11],
        f"{clean_texts[11]} password=Zk3q9Xw27Lm",
        "BUY!! " * 200,
        clean_texts[0],
        f"{clean_texts[1]} w1 w2",
    ]
    tables = {
        "documents": rows_of(spark, enumerate(texts)),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id != 12)) for doc_id in range(15)], ["doc_id", "quality"]
        ),
        "benchmark": spark.createDataFrame(
            [(1, clean_texts[2][:200])], ["item_id", "text"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert sorted(encoded) == [0, 1, *range(3, 12)]
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in encoded.values()
    )
    redacted_df = corpus_pipeline.encode(
        spark,
        rows_of(spark, [(11, f"{clean_texts[11]} password=[REDACTED]")]),
        str(tmp_path),
    )
    assert encoded[11] == redacted_df.first()


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(generate_words(1, 100_000))),
    ]
    docs_df, n_blank = rows_of(spark, rows), 8
    result_df = STAGES[name](spark, docs_df, data_dir)
    if name != "encode":
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
    if name == "select_quality":
        assert 0 < result_df.count() <= len(rows) - n_blank
    else:
        assert result_df.count() == (
            len(set(rows)) + n_blank // 2
            if name == "drop_near_duplicates"
            else len(rows)
        )
    assert STAGES[name](spark, rows_of(spark, []), data_dir).count() == 0
