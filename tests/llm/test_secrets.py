"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import hashlib
import random
import re

from lotledger.llm.queries import document_secrets
from lotledger.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents

OWNERSHIP_COLUMNS = ", owner string, repository string"
ACCESS_KEY = "AKIA" + "Q7ZP2M4XW9RT5KD3"
HIGH_ENTROPY_TOKEN = "q8Zr1Lw5Nc7Vt3Hy9Km2Px6Gd4Bs0JfU"


def find_high_confidence_spans(text, whole_match=False):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?i){assignment_regex}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_document_secrets_query_matches_reference_regexes(spark, data_dir):
    results = collect_by_id(document_secrets(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        spans, row = find_high_confidence_spans(
            doc.text, whole_match=True
        ), results.pop(doc.doc_id)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not results


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'😀 Token = "{"7f3a9c" * 4}" secret:short {"0" * 23}api_key={ACCESS_KEY}'
    rows = [(1, text, "me"), (2, None, None)]
    documents(spark, rows, ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_by_id(document_secrets(spark, str(tmp_path)))
    for doc_id, counts, spans in (
        (1, (2, 1, 2), "assign:2:35,hex:11:35,hex:50:74,assign:73:101,access:81:101"),
        (2, (0, 0, 0), ""),
    ):
        assert results[doc_id][1:6] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_scan_matches_reference_regexes_on_random_and_edge_case_texts(spark, scratch):
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc123",
    ]
    fragments += ["0f" * 6, "AKIA", "ZX81" * 2, "\n"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 2_000_000 + ACCESS_KEY,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    docs_df = documents(
        spark,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        OWNERSHIP_COLUMNS,
    )
    results = collect_by_id(scan_secrets(docs_df, scratch))
    for doc_id, text in enumerate(texts):
        actual_spans = [
            secret[:3]
            for secret in results[doc_id].secrets
            if secret.kind in ("assign", "access", "hex")
        ]
        assert actual_spans == find_high_confidence_spans(text)


def test_owner_count_distinguishes_examples_from_leaks(spark, scratch):
    example_text = f"{ACCESS_KEY} {HIGH_ENTROPY_TOKEN[::-1]}"
    leaked_text = (
        f"https://me:{HIGH_ENTROPY_TOKEN[:12]}@db.example {HIGH_ENTROPY_TOKEN}"
    )
    rows = [
        (doc_id, f"{example_text} {doc_id}", f"owner{doc_id % 3}", f"repo{doc_id}")
        for doc_id in range(6)
    ]
    rows += [
        (doc_id, leaked_text, "alone", f"repo{doc_id}") for doc_id in range(10, 30)
    ]
    rows += [(None, "password = changeme", None, None)] * 2
    findings_df = scan_secrets(documents(spark, rows, OWNERSHIP_COLUMNS), scratch)
    results = {
        doc_id: [(s.kind, *s[3:]) for s in row.secrets]
        for doc_id, row in collect_by_id(findings_df).items()
    }
    assert results[0] == [("access", 3, 6, "example")]
    assert results[10] == [("url", 1, 20, "live"), ("random", 1, 20, "live")]
    assert results[None] == [("assign", 1, 1, "weak")]
    assert findings_df.count() == len(rows)


def test_redacts_only_leaked_secrets(spark, scratch):
    rows = [
        (doc_id, f"see {ACCESS_KEY}", f"owner{doc_id}", "docs", 1)
        for doc_id in range(5)
    ]
    rows += [
        (7, None, None, None, None),
        *[(8, f'é token = "{"7f3a9c" * 5}" passwd:hunter22', "me", "app", 1)] * 2,
    ]
    docs_df = documents(spark, rows, f"{OWNERSHIP_COLUMNS}, n_chars bigint")
    redacted_df = redact_secrets(docs_df, scan_secrets(docs_df, scratch), scratch)
    expected = 'é token = "[REDACTED]" passwd:[REDACTED]'
    assert redacted_df.dtypes == docs_df.dtypes
    assert sorted(row[:5] for row in redacted_df.collect()) == [
        *rows[:6],
        *[(8, expected, "me", "app", len(expected))] * 2,
    ]


def test_redacts_private_keys_unless_shared_by_many_owners(spark, scratch):
    def format_pem(body):
        return f"-----BEGIN PRIVATE KEY-----\n{body}-----END PRIVATE KEY-----"

    rng = random.Random(2)
    bodies = [base64.encodebytes(rng.randbytes(2300)).decode() for _ in range(3000)]
    assert sum("your" in body.lower() for body in bodies[1:]) > 3
    rows = [
        (doc_id, format_pem(body), "me", "app")
        for doc_id, body in enumerate([*bodies[1:], "YourKeyHere" * 9])
    ]
    rows += [(-i, format_pem(bodies[0]), f"owner{i}", "manual") for i in range(1, 6)]
    docs_df = documents(spark, rows, OWNERSHIP_COLUMNS)
    text_counts_df = (
        redact_secrets(docs_df, scan_secrets(docs_df, scratch), scratch)
        .groupBy("text")
        .count()
    )
    assert dict(text_counts_df.collect()) == {
        format_pem("[REDACTED]"): 3000,
        format_pem(bodies[0]): 5,
    }


def test_empty_input_returns_no_rows(spark, scratch):
    docs_df = documents(spark, [], OWNERSHIP_COLUMNS)
    assert redact_secrets(docs_df, scan_secrets(docs_df, scratch), scratch).count() == 0
