"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lotledger import queries
from lotledger.queries import checks, files, market
from tests.expected import (
    SQL_FOLDER,
    assert_matches_sql,
    database,
    query_expected_rows,
    statement,
)

QUERIES_WITH_SQL = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        importlib.import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name and (SQL_FOLDER / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since no single comparison saturates the machine."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir), data_dir, statement(name)
        )

    database(data_dir)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, comparisons):
    comparisons[name].result()


def test_findings_report_counts_all_findings_and_includes_sample_detail(
    spark, data_dir
):
    report_df = checks.findings_report(spark, data_dir)
    assert_matches_sql(report_df.drop("detail"), data_dir, statement("finding_counts"))
    assert all(row.detail for row in report_df.collect())


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profile = files.approx_column_profile(spark, data_dir).collect()
    assert {(row.feed, row.column_name): row.asDict() for row in profile} == {
        (row["feed"], row["column_name"]): row
        | {"distinct_values": pytest.approx(row["distinct_values"], 0.05, 2)}
        for row in query_expected_rows(data_dir, statement("exact_column_profile"))
    }


def test_approx_price_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = query_expected_rows(data_dir, statement("sorted_prices"))
    percentiles_by_group = {
        row[:3]: row
        for row in market.approx_price_percentiles(spark, data_dir).collect()
    }
    assert len(percentiles_by_group) == len(groups)
    for group in groups:
        row, prices = (
            percentiles_by_group[group["sector"], group["city"], group["cal_year"]],
            group["prices"],
        )
        assert row.row_count == len(prices)
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == estimate
            ]
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )
