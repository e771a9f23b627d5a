import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from lotledger.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoding
from lotledger.llm.queries import (
    ENCODING_RANKS,
    encoding_round_trip,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words


def library(pattern=SPLIT_PATTERN):
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(ENCODING_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding(spark, resolve_tokenizer_path(ENCODING_RANKS))


def test_query_matches_tiktoken_and_round_trips(spark, data_dir):
    actual = collect_by_id(encoding_round_trip(spark, data_dir))
    reference = library()
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        token_ids = reference.encode_ordinary(doc.text or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text or "")
        )
        assert actual.pop(doc.doc_id)[1:] == (len(token_ids), *digests)
    assert not actual


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(32_768, 1024), (97, 61), (64, 64), (150, 1)]
)
def test_chunking_preserves_token_ids(spark, encoding, chunk_bytes, overlap_bytes):
    rng = random.Random(4)
    fragments = [
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "re",
        "word",
        "é",
        "漢字",
        "😀",
        "12",
        "!?",
        "౜",
        "\U00011de0",
        "́",
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)
    )
    texts = [*EDGE_CASE_TEXTS, "ab" * 2000, " " * 3000 + "x", *random_texts]
    reference = library()
    encoded_df = encoding.encode(
        documents(spark, enumerate(texts)), chunk_bytes, overlap_bytes
    )
    actual = collect_by_id(encoded_df.withColumn("decoded", encoding.decode("ids")))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == reference.encode_ordinary(text or "")
        assert actual[doc_id].decoded == (text or "").encode()


def test_repairs_chunks_whose_split_boundaries_never_align(spark):
    three_digit_pattern = r"\p{N}{1,3}|[^\p{N}]+"
    digits = "".join(random.Random(5).choices("0123456789", k=2000))
    encoding = BytePairEncoding(
        spark, resolve_tokenizer_path(ENCODING_RANKS), three_digit_pattern
    )
    encoded_df = encoding.encode(documents(spark, [(1, digits)]), 100, 50)
    assert encoded_df.first().ids == library(three_digit_pattern).encode_ordinary(
        digits
    )


def test_preserves_long_documents_with_duplicate_and_null_ids(spark, encoding):
    long_text = " ".join(generate_words(1, 200_000))
    other_text = " ".join(generate_words(2, 10_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (None, other_text),
        (2, "short"),
        (2, "short"),
    ]
    reference = library()
    actual = Counter(
        (row.doc_id, tuple(row.ids))
        for row in encoding.encode(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, tuple(reference.encode_ordinary(text))) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    partial_utf8_id = library().encode_single_token(b"\xc3")
    token_id_lists = [[partial_utf8_id], [], None, [None], [-1], [10**6]]
    decoded_df = spark.createDataFrame(
        [(token_ids,) for token_ids in token_id_lists], "ids array<int>"
    ).select(encoding.decode("ids"))
    assert [row[0] for row in decoded_df.coalesce(1).collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_overlap(spark, encoding):
    assert (
        encoding.encode(documents(spark, [])).select(encoding.decode("ids")).collect()
        == []
    )
    with pytest.raises(ValueError, match="overlap"):
        encoding.encode(documents(spark, []), chunk_bytes=10, overlap_bytes=11)
