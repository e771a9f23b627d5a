import random
import re
from collections import defaultdict

import pytest

from lotledger.llm import queries, statements
from lotledger.llm.repeated_lines import LineRunStore, drop_repeated_lines, hash_lines
from lotledger.operators import sizing
from lotledger.session import sql_settings
from lotledger.sinks.summaries import SummaryTable
from tests.builders import values
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
)


def brute_force_strip_lines(
    rows: list[tuple], min_length: int, min_documents: int
) -> list[tuple]:
    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(-1e99 if doc_id is None else doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalise(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text if kept_lines == lines else "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def collect_stripped_documents(spark, scratch, rows: list[tuple], **kwargs) -> list:
    result_df = drop_repeated_lines(documents(spark, rows), scratch, **kwargs)
    assert result_df.select("document.*").columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
    ]
    return result_df.select(
        "document.doc_id", "document.text", "n_lines", "n_dropped"
    ).collect()


def test_line_repeated_in_five_documents_is_kept_only_in_highest_doc_id(spark, scratch):
    line, short_line = "é" * 39 + "x", "é" * 39
    rows = [
        (1, f"{line}\nown"),
        (2, f" {'é' * 39}X\r"),
        (3, f"\n{line}\n"),
        (4, line),
        (9, f"{line}\n{line}"),
    ]
    rows += [
        (doc_id, f"{short_line}\n{line.upper()}") for doc_id in (5, 5, 6, 7, 8)
    ] + [(0, f"{short_line} \n\xa0{line}")]
    expected = [
        (1, "own", 2, 1),
        (2, "", 1, 1),
        (3, "\n", 3, 1),
        (4, "", 1, 1),
        *((*row, 2, 0) for row in rows[4:]),
    ]
    assert_same_rows(
        collect_stripped_documents(spark, scratch, rows, batches=2), expected
    )


@pytest.mark.parametrize(
    ("min_length", "min_documents", "batches", "limit"),
    [(0, 2, 1, 1 << 20), (3, 4, 5, 0)],
)
def test_edge_cases_match_brute_force(
    spark, scratch, monkeypatch, min_length, min_documents, batches, limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", limit)
    rng = random.Random(batches)
    line_pool = [f"Line {i}" for i in range(150)] + [
        text for text in EDGE_CASE_TEXTS if text
    ]

    def generate_line() -> str:
        cased_line = rng.choice([str.upper, str])(rng.choice(line_pool))
        return rng.choice(["", " \t", "\x1c"]) + cased_line + rng.choice("\r\v ")

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, texts[1]),
        (3, texts[3]),
        (4, texts[5]),
    ]
    rows += [
        (-1, "Line 1\n" * 60_000),
        *((doc_id, "Line 1") for doc_id in range(500, 600)),
    ]
    actual = collect_stripped_documents(
        spark,
        scratch,
        rows,
        min_length=min_length,
        min_documents=min_documents,
        batches=batches,
    )
    assert_same_rows(actual, brute_force_strip_lines(rows, min_length, min_documents))


def test_empty_input_returns_no_rows(spark, scratch):
    assert collect_stripped_documents(spark, scratch, [], batches=2) == []


def test_run_store_compacts_deduplicates_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    def add_batch(batch_id: int) -> list[int]:
        store = LineRunStore(spark, str(tmp_path), fan_in=2, buckets=2)
        store.add(
            hash_lines(
                documents(spark, [(9 - batch_id, f"shared\nown {batch_id}")]),
                min_length=1,
            ),
            str(batch_id),
        )
        return store.levels()

    assert [add_batch(batch_id) for batch_id in (0, 1, 1, 2)] == [[0], [1], [1], [1, 0]]
    hashes_df = spark.range(5).selectExpr("id AS hash_high", "id AS hash_low")
    with sql_settings(
        spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    ):
        plan = get_executed_plan(LineRunStore(spark, str(tmp_path)).unseen(hashes_df))
    assert [
        len(re.findall(pattern, plan))
        for pattern in ("SortMergeJoin.*LeftAnti", "Exchange", "Sort ")
    ] == [2, 1, 1]

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SummaryTable, "upsert")
        add_batch(3)
    assert add_batch(3) == [2]
    assert values(
        LineRunStore(spark, str(tmp_path)).repeated(2), "n_docs", "keeper"
    ) == [(4, 9)]


def test_line_deduplication_query_matches_reference_sql(spark, data_dir):
    result_df = queries.line_deduplication(spark, data_dir)
    assert_matches_sql(result_df, data_dir, statements.LINE_DEDUPLICATION_SQL)
    assert result_df.filter("n_dropped > 0").count() > 0
