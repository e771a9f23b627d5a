from collections import Counter, defaultdict

import pytest
import regex
import zstandard
from pyspark.sql.functions import avg, col, expr, when

from lotledger.llm.language import identify_languages, train_dictionaries
from lotledger.llm.queries import document_languages
from tests.llm.corpus import collect_by_id, documents

ENGLISH_TEXT = (
    "the weather was fine and they walked through the old town with their children"
)
GERMAN_TEXT = (
    "das wetter war schön und sie gingen mit ihren kindern durch die alte stadt"
)


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (1, ENGLISH_TEXT, "en"),
        (2, GERMAN_TEXT, "de"),
        (3, None, "fr"),
        (4, "42", "es"),
        (5, "x", None),
    ]
    return train_dictionaries(documents(spark, rows, ", lang string"))


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    held_out_df = (
        document_languages(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    is_correct = expr("double(lang_pred = lang)")
    accuracy, accepted_accuracy = held_out_df.agg(
        avg(is_correct), avg(when(~col("rejected"), is_correct))
    ).first()
    assert accepted_accuracy >= accuracy > 0.98


def test_training_ignores_unlabelled_rows_non_letters_and_duplicates(dictionaries):
    words_by_lang = {
        lang: content.decode().split() for lang, content in dictionaries.items()
    }
    assert words_by_lang == {
        "de": sorted(set(GERMAN_TEXT.split())),
        "en": sorted(set(ENGLISH_TEXT.split())),
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "'all ' || translate(id, '0123456789', 'qrstuvwxyz') AS text", "'en' AS lang"
    )
    trained_dictionaries = train_dictionaries(docs_df, texts_per_language=10)
    assert len(trained_dictionaries["en"].split()) == 11
    assert train_dictionaries(docs_df, dictionary_bytes=4) == {"en": b"all"}
    assert trained_dictionaries == train_dictionaries(
        docs_df.repartition(3), texts_per_language=10
    )


def test_sampled_texts_are_not_truncated(spark):
    mostly_numeric_text = f"{GERMAN_TEXT} {'12 345 ' * 5000} schluss"
    trained_dictionaries = train_dictionaries(
        documents(
            spark,
            [(1, mostly_numeric_text, "de"), (2, ENGLISH_TEXT, "en")],
            ", lang string",
        )
    )
    assert {*trained_dictionaries["de"].decode().split()} == {
        *GERMAN_TEXT.split(),
        "schluss",
    }
    assert (
        identify_languages(
            documents(spark, [(1, mostly_numeric_text)]), trained_dictionaries
        )
        .first()
        .lang
        == "de"
    )


def test_distinguishes_300_languages(spark):
    synthetic_word_expr = (
        "translate(sha2(string(id), 256), '0123456789', 'ghijklmnop') AS text"
    )
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", synthetic_word_expr, "string(id) AS lang"
    )
    assert (
        identify_languages(docs_df, train_dictionaries(docs_df))
        .filter("lang = string(doc_id)")
        .count()
        == 300
    )


def test_dictionaries_and_predictions_match_reference_implementation(spark, data_dir):
    def normalize_text(text: str) -> bytes:
        return regex.sub(r" ?[^\pL\pM ][^\pL\pM]*", " ", text.lower()).encode()

    def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
        match_params = {
            "strategy": zstandard.STRATEGY_LAZY,
            "min_match": 4,
            "hash_log": 16,
            "chain_log": 16,
        }
        params = zstandard.ZstdCompressionParameters(
            window_log=20, search_log=3, write_content_size=0, **match_params
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = [row for row in docs_df.collect() if regex.search(r"\pL", row.text or "")]
    doc_freqs_by_lang = defaultdict(Counter)
    for lang, text in {(row.lang, row.text) for row in rows if row.lang}:
        doc_freqs_by_lang[lang].update(set(normalize_text(text).split()))
    expected = {}
    for lang, doc_freqs in doc_freqs_by_lang.items():
        ranked_words = b" ".join(
            sorted(doc_freqs, key=lambda word: (doc_freqs[word], word))
        )
        expected[lang] = (b" " + ranked_words)[-5000:].partition(b" ")[2]
    assert (
        train_dictionaries(docs_df, texts_per_language=len(rows), dictionary_bytes=5000)
        == expected
    )

    predictions = collect_by_id(identify_languages(docs_df, expected))
    compressors = {lang: make_compressor(content) for lang, content in expected.items()}
    for row in rows:
        frames = [
            frame + bytes(64)
            for frame in regex.findall(rb"(?s).{1,4096}", normalize_text(row.text))
        ]
        sizes = sorted(
            (sum(len(compressor.compress(frame)) for frame in frames), lang)
            for lang, compressor in compressors.items()
        )
        assert predictions[row.doc_id][1:3] == (
            sizes[0][1],
            pytest.approx(1 - sizes[0][0] / sizes[1][0]),
        )


def test_handles_edge_case_texts(spark, dictionaries):
    mostly_german = " ".join([ENGLISH_TEXT] * 100 + [GERMAN_TEXT] * 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (4, "ЖЖ"),
        (5, ENGLISH_TEXT.upper()),
        (6, mostly_german),
        (None, GERMAN_TEXT),
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, rows), dictionaries)
    )
    assert [predictions[doc_id][1:] for doc_id in (1, 2, 3)] == [("und", 0, "und")] * 3
    assert predictions[4][1:] == (
        "de",
        0,
        "und",
    ), "a tie goes to the first language and is rejected"
    assert [predictions[doc_id].lang for doc_id in (5, 6, None)] == ["en", "de", "de"]


def test_handles_duplicate_rows_empty_tables_and_too_few_languages(spark, dictionaries):
    duplicates_df = documents(spark, [(1, ENGLISH_TEXT)] * 2)
    empty_df = documents(spark, [], ", lang string")
    assert identify_languages(empty_df, dictionaries).count() == 0
    assert (
        identify_languages(duplicates_df, train_dictionaries(empty_df)).collect()
        == [(1, "und", 0, "und")] * 2
    )
    assert (
        identify_languages(duplicates_df, {"de": b"x"}).collect()
        == [(1, "de", 0, "und")] * 2
    )
