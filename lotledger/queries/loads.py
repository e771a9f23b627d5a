"""Load queries. Each runs a load and reads the result back from the warehouse."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from lotledger import tables
from lotledger.feeds import market, sectors, side
from lotledger.feeds.spec import Feed
from lotledger.functions.measures import shared_measures
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.plans import ingest
from lotledger.plans.load import (
    FACT_COLUMN_MAPPING,
    LOADED,
    load_feeds,
    load_quarter,
    exclude_loaded_files,
)
from lotledger.plans.side_tables import store_side_tables
from lotledger.queries.trial import Sandbox
from lotledger.reports.holdings import with_currency
from lotledger.sources.listing import FAMILIES
from lotledger.sources.uploads import read_folder


def _load_and_read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    load_feeds([feed], sandbox.inbox, sandbox.warehouse, sandbox.run)
    stored_df = sandbox.warehouse.read(feed.table)
    if feed.table != tables.FACTS:
        return stored_df
    reverse_mapping = {
        fact_name: name for name, fact_name in FACT_COLUMN_MAPPING.items()
    }
    return stored_df.withColumns(shared_measures(stored_df.columns)).withColumnsRenamed(
        reverse_mapping
    )


def _load_and_read_side_tables(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    store_side_tables(feeds, sandbox.inbox, sandbox.warehouse, sandbox.run)
    return union_all(
        sandbox.warehouse.read(feed.table).withColumn("target_table", lit(feed.table))
        for feed in feeds
    )


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed file through its feed in a single run and return each file's load status."""
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    log_df = load_feeds(
        market.STANDARD_FEEDS, sandbox.inbox, sandbox.warehouse, sandbox.run
    )
    return log_df.select(
        "file_id", "file_name", "feed", "verdict", "rows_read", "rows_loaded"
    )


def load_requested_quarter(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    quarter: int = 1,
    terms: Sequence[str] = ("lam", "DIEN", "an", "zzz"),
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Load one quarter's files for the given areas and file families and return each file's load status."""
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    log_df = load_quarter(
        market.STANDARD_FEEDS,
        sandbox.inbox,
        sandbox.warehouse,
        sandbox.run,
        year,
        quarter,
        terms,
        families,
    )
    return log_df.select(
        "family", "file_id", "folder", "file_name", "feed", "verdict", "rows_loaded"
    )


def load_main_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six main sectors into versioned facts. ``known_key`` is null for projects inserted by this load."""
    return _load_and_read_feed(spark, data_dir, market.MAIN_SECTOR).select(
        "file_id",
        "row_no",
        "file_name",
        "sector",
        "date_key",
        "project_name",
        "sub_project_name",
        "city",
        "district",
        "status",
        "developer",
        "grade",
        "project_type",
        "stock",
        "taken",
        "price",
        "known_key",
        "project_key",
    )


def load_single_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each main-sector file as a single quarter, deriving the date from the file name."""
    return _load_and_read_feed(
        spark, data_dir, market.single_period(market.MAIN_SECTOR)
    ).select(
        "file_id",
        "row_no",
        "sector",
        "date_key",
        "sub_project_name",
        "city",
        "district",
        "stock",
        "taken",
        "known_key",
        "project_key",
    )


def load_industrial_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load industrial parks into versioned facts, adding new parks to the dimension."""
    return _load_and_read_feed(spark, data_dir, market.INDUSTRIAL_PARK).select(
        "file_id",
        "row_no",
        "file_name",
        "date_key",
        "project_name",
        "sub_project_name",
        "city",
        "district",
        "status",
        "project_sub_type",
        "developer",
        "project_type",
        "stock",
        "taken",
        "price",
        "known_key",
        "project_key",
    )


def load_single_period_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each industrial-park file as a single quarter, deriving the date from the file name."""
    return _load_and_read_feed(
        spark, data_dir, market.single_period(market.INDUSTRIAL_PARK)
    ).select(
        "file_id",
        "row_no",
        "date_key",
        "sub_project_name",
        "city",
        "district",
        "developer",
        "stock",
        "taken",
        "known_key",
        "project_key",
    )


def load_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tenant lists of industrial parks."""
    return _load_and_read_feed(spark, data_dir, market.TENANT).select(
        "file_id",
        "row_no",
        "file_name",
        "date_key",
        "project_name",
        "sub_project_name",
        "project_type",
        "project_sub_type",
        "city",
        "district",
        "tenant_name_vn",
        "tenant_name_eng",
        "nationality",
        "industry_lv1",
        "acquired_area",
    )


def load_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unit listings of existing apartment and villa projects."""
    return _load_and_read_feed(spark, data_dir, market.PRODUCT_MIX).select(
        "file_id",
        "row_no",
        "sector",
        "project_key",
        "date_key",
        "city",
        "district",
        "grade",
        "product_code",
        "gfa",
        "nsa",
        "la",
        "discount",
        "primary_price_gfa",
    )


def load_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load economic indicators with standardized city and indicator names."""
    return _load_and_read_feed(spark, data_dir, market.MACRO).select(
        "file_id",
        "row_no",
        "file_name",
        "date_key",
        "city",
        "district",
        "indicator",
        "attribute_lv1",
        "indicator_unit",
        "indicator_value",
        "source_name",
        "input_date",
    )


def load_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the URLs of each city's quarterly commentary images."""
    return _load_and_read_feed(spark, data_dir, market.COMMENTARY).select(
        "file_id",
        "row_no",
        "file_name",
        "file_date",
        "date_key",
        "city",
        "commentary_image",
    )


def load_fdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load foreign-investment registrations with translated project names and standardized categories."""
    return _load_and_read_feed(spark, data_dir, market.FOREIGN_INVESTMENT).select(
        "file_id",
        "row_no",
        "file_name",
        "date_key",
        "project_name",
        "project_name_eng",
        "investor_name",
        "investor_nationality",
        "industry_lv1",
        "investment_form",
        "city",
        "district",
        "registered_fdi",
        "additional_fdi",
        "registered_date",
        "project_objective",
        "email",
    )


def load_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lists of public works with standardized locations and categories."""
    return _load_and_read_feed(spark, data_dir, market.INFRASTRUCTURE).select(
        "file_id",
        "row_no",
        "file_name",
        "date_key",
        "work_name",
        "city",
        "district",
        "region_name",
        "infrastructure_level_1",
        "infrastructure_level_2",
        "source_link",
    )


def ingest_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest raw main-sector CSV and XLSX files into the fact table and return each file's load status.

    Files are read from ``folder`` if given, otherwise from the ``file_uploads`` table.
    """
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    uploads_df = (
        read_folder(spark, folder) if folder else sandbox.tables["file_uploads"]
    )
    log_df = ingest.ingest_uploads(
        [market.MAIN_SECTOR],
        uploads_df,
        sandbox.warehouse,
        sandbox.run,
        read_dates=False,
    )
    facts_df = sandbox.warehouse.read(tables.FACTS)
    grouped_by_file = facts_df.withColumns(shared_measures(facts_df.columns)).groupBy(
        "file_id"
    )
    totals_df = grouped_by_file.agg(
        F.sum("stock").alias("stock"), F.sum("taken").alias("taken")
    )
    return (
        with_currency(log_df)
        .join(totals_df, "file_id", "left")
        .fillna(0.0, ["stock", "taken"])
        .selectExpr(
            "file_id AS upload_id",
            "file_name",
            "verdict",
            "rows_loaded",
            "stock",
            "taken",
            "is_current",
        )
    )


def ingest_feed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files of the non-main-sector feeds into versioned tables, parsing workbook dates.

    Returns selected columns for each stored row, plus one row with the ``verdict`` of each upload that was not loaded.
    """
    exprs_by_feed = {
        market.INDUSTRIAL_PARK: (
            f"{sectors.INDUSTRIAL_PARK.stock} AS amount",
            "known_key AS member_key",
        ),
        market.TENANT: ("acquired_area AS amount",),
        market.PRODUCT_MIX: ("gfa AS amount", "project_key AS member_key"),
        market.MACRO: ("indicator_value AS amount", "input_date AS cell_date"),
        market.COMMENTARY: (),
        market.FOREIGN_INVESTMENT: (
            "registered_fdi AS amount",
            "registered_date AS cell_date",
        ),
        market.INFRASTRUCTURE: (),
    }
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    log_df = ingest.ingest_uploads(
        list(exprs_by_feed),
        sandbox.tables["feed_uploads"],
        sandbox.warehouse,
        sandbox.run,
    )
    stored_df = union_all(
        sandbox.warehouse.read(feed.table).selectExpr(
            "file_id", "row_no", "date_key", _city_select_expr(feed), *exprs
        )
        for feed, exprs in exprs_by_feed.items()
    )
    loaded_df = join_null_safe(
        stored_df,
        with_currency(log_df).select("file_id", "feed", "verdict", "is_current"),
        "file_id",
    )
    not_loaded_df = log_df.filter(col("verdict") != LOADED).selectExpr(
        "file_id", "0L AS row_no", "feed", "verdict"
    )
    return union_all([loaded_df, not_loaded_df]).selectExpr(
        "file_id AS upload_id",
        "row_no",
        "feed",
        "verdict",
        "date_key",
        "city",
        "amount",
        "cell_date",
        "member_key",
        "is_current",
    )


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded, then listed, main-sector files into one warehouse and return each file's load status.

    File IDs start at 1 in both sources, so a file is skipped only if it was already loaded from the same source.
    """
    sandbox = Sandbox(spark, data_dir, with_facts=False)
    uploads_df = sandbox.tables["file_uploads"]
    feeds = [market.MAIN_SECTOR]
    ingest.ingest_uploads(
        feeds,
        uploads_df,
        sandbox.warehouse,
        replace(sandbox.run, id="uploads"),
        read_dates=False,
    )
    load_feeds(
        feeds,
        exclude_loaded_files(sandbox.inbox, sandbox.warehouse).settled(sandbox.scratch),
        sandbox.warehouse,
        sandbox.run,
    )
    return sandbox.warehouse.read(tables.LOAD_LOG).select(
        "file_source", "file_id", "file_name", "verdict", "rows_loaded"
    )


def _city_select_expr(feed: Feed) -> str:
    return (
        f"{FACT_COLUMN_MAPPING['city']} AS city"
        if feed.table == tables.FACTS
        else "city"
    )


def load_manual_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manual change logs unmodified. Return one row per stored cell and one per file that was not loaded."""
    sandbox = Sandbox(spark, data_dir)
    log_df = ingest.load_manual_changes(
        sandbox.tables["feed_uploads"], sandbox.warehouse, sandbox.run
    )
    cells_df = sandbox.warehouse.read(side.MANUAL_CHANGES.table).select(
        "file_id",
        "row_no",
        explode("other_cells").alias("column_name", "cell"),
        lit(LOADED).alias("verdict"),
    )
    not_loaded_df = log_df.filter(col("verdict") != LOADED).selectExpr(
        "file_id", "0L AS row_no", "verdict"
    )
    return union_all([cells_df.dropna(subset="cell"), not_loaded_df]).withColumnRenamed(
        "file_id", "upload_id"
    )


def load_area_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append commune and district lists to their respective map tables."""
    return _load_and_read_side_tables(
        spark, data_dir, [side.COMMUNES, side.DISTRICTS]
    ).select(
        "file_id",
        "row_no",
        "target_table",
        "province",
        "district",
        "ward",
        "residents",
        "file_date",
    )


def load_infrastructure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append route points unmodified, regardless of each file's schema. Return one row per stored cell."""
    points_df = _load_and_read_side_tables(spark, data_dir, [side.ROUTE_POINTS])
    cells_df = points_df.select(
        "file_id", "row_no", explode("other_cells").alias("column_name", "cell")
    )
    return cells_df.dropna(subset="cell")


def load_shop_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append retailer and street-shop lists, routing each to its target table by file name."""
    return _load_and_read_side_tables(
        spark, data_dir, [side.RETAILER_INPUT, side.STREET_RETAIL]
    ).select(
        "file_id",
        "row_no",
        "target_table",
        "file_name",
        "shop_name",
        "street",
        "asking_rent",
        "contact_number",
        "note",
    )


def refresh_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the school and case-study tables with the contents of their source files."""
    return _load_and_read_side_tables(
        spark, data_dir, [side.SCHOOLS, side.CASE_STUDY]
    ).select(
        *("file_id", "row_no", "target_table"),
        coalesce("school_name", "site_name").alias("entry_name"),
        coalesce("location", "note").alias("detail"),
    )
