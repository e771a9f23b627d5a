"""Tests that files are identified by source, per-source ID and cell contents, so jobs never confuse two files."""

from lotledger.feeds.market import MAIN_SECTOR
from lotledger.plans.corrections import apply_patches, process_backlog
from lotledger.plans.dictionary_upkeep import retry_rejects
from lotledger.plans.indicators import read_current_series, merge_indicator_files
from lotledger.plans.review import validate_and_route_files
from lotledger.queries import loads
from tests.builders import values
from tests.expected import assert_matches_sql, statement
from tests.uploads import save


def test_all_source_files_are_validated_after_uploads(spark, data_dir):
    load_log_df = loads.load_all_sources(spark, data_dir)
    expected_sql = f"SELECT file_id, file_name, verdict, rows_loaded FROM ({statement('load_all_feeds')}) WHERE is_main(feed)"
    assert_matches_sql(
        load_log_df.filter("file_source = 'source_files'").drop("file_source"),
        data_dir,
        expected_sql,
    )
    assert (
        load_log_df.filter("verdict = 'loaded'")
        .groupBy("file_id")
        .count()
        .filter("count = 2")
        .count()
        > 0
    )
