"""Import dictionaries and feed templates from manually maintained workbooks.

For each file stem, only the latest usable workbook is imported. Unusable workbooks are logged to ``findings`` and never
delete existing data. Imports are idempotent because they depend only on the workbooks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    substr,
    when,
)

from lotledger import tables
from lotledger.functions import file_names, headers
from lotledger.functions.parsing import number
from lotledger.functions.text import tidy
from lotledger.operators import findings, gate
from lotledger.operators.dictionaries import (
    DEVELOPER_DOMAIN,
    WORKBOOK_DOMAINS,
    apply_edits,
)
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.plans.dictionary_upkeep import EDIT_SHEET_EXPORT
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Change, Run, Warehouse
from lotledger.sources.inbox import Inbox
from lotledger.sources.tables import SCHEMAS
from lotledger.sources.uploads import open_uploads

SHEET_DOMAINS = (DEVELOPER_DOMAIN, *WORKBOOK_DOMAINS)
DICTIONARY_SUFFIX = "_Dictionary"
TEMPLATE_PREFIX = "Template_"
WIDTHS_STEM = "DataType"


def import_dictionaries(
    uploads: DataFrame, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Overwrite each domain from its ``<domain>_Dictionary`` workbook, if any, and return the full dictionary.

    A workbook must have a ``Cleaned_<domain>`` column and at least one ``Raw_<domain>`` value. In the developer
    workbook, ``Update_Developer`` values are applied as edits, and a new edit sheet is exported. Imported entries
    retain their ``upload_id`` and ``row_no`` and are assigned IDs in row order.
    """
    stems = [domain + DICTIONARY_SUFFIX for domain in SHEET_DOMAINS]
    with Scratch(warehouse.spark) as scratch, warehouse.change(
        "import dictionaries", run
    ) as change:
        inbox = open_uploads(
            _filter_workbooks(uploads, _file_stem().isin(stems)), scratch
        )
        sheet_rows = scratch.keep(
            apply_edits(_read_dictionary_rows(inbox), run.import_date).drop("edited")
        )
        files_with_counts = inbox.files.join(
            sheet_rows.groupBy("file_id").count(), "file_id", "left"
        )
        latest_files = scratch.keep(
            _select_latest_usable_files(
                files_with_counts,
                isnotnull("count"),
                "It has no complete entry.",
                change,
            )
        )

        existing = warehouse.read_or_empty(
            tables.DICTIONARY, SCHEMAS[tables.DICTIONARY]
        )
        replaced_domains = [
            stem.removesuffix(DICTIONARY_SUFFIX)
            for (stem,) in latest_files.select("file_name").collect()
        ]
        retained = existing.filter(~col("domain_name").isin(replaced_domains))
        max_id = retained.agg(F.max("entry_id")).first()[0] or 0
        domain_position = array_position(lit(list(SHEET_DOMAINS)), col("domain_name"))
        entry_id = max_id + (col("row_no") - 1) * len(SHEET_DOMAINS) + domain_position
        imported = gate.filter_by_file_id(sheet_rows, latest_files).withColumnRenamed(
            "file_id", "upload_id"
        )
        written_df = change.replace(
            tables.DICTIONARY,
            union_all([retained, imported.withColumn("entry_id", entry_id)]),
        )
        developers = written_df.filter(col("domain_name") == DEVELOPER_DOMAIN)
        change.export(
            EDIT_SHEET_EXPORT,
            developers.withColumn("update_value", lit(None).cast("string")),
        )
    return written_df


def import_templates(uploads: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Overwrite each feed's template from its ``Template_<feed>`` workbook header, if any, and return all templates.

    Column widths come from the ``DataType`` workbook, which has one sheet per feed with ``column_name`` and
    ``max_length`` columns. A column has no length limit unless its first matching row specifies a positive integer.
    """
    is_template = col("file_name").startswith(TEMPLATE_PREFIX)
    with Scratch(warehouse.spark) as scratch, warehouse.change(
        "import templates", run
    ) as change:
        workbooks = _filter_workbooks(
            uploads,
            _file_stem().startswith(TEMPLATE_PREFIX) | (_file_stem() == WIDTHS_STEM),
        )
        is_usable = isnull("error") & (
            ~is_template | isnotnull(array_max("header_cells"))
        )
        latest_files = scratch.keep(
            _select_latest_usable_files(
                open_uploads(workbooks, scratch).files,
                is_usable,
                "It has no header.",
                change,
            )
        )
        columns_df = latest_files.filter(is_template).select(
            substr("file_name", lit(len(TEMPLATE_PREFIX) + 1)).alias("feed"),
            posexplode("header_cells").alias("place", "header_name"),
            col("file_id").alias("upload_id"),
        )
        feeds = [feed for (feed,) in columns_df.select("feed").distinct().collect()]
        widths_file = workbooks.join(
            latest_files.filter(~is_template),
            col("upload_id") == col("file_id"),
            "left_semi",
        )
        widths = _read_column_widths(widths_file, feeds, scratch)
        imported = join_null_safe(
            columns_df.dropna(subset="header_name"), widths, ["feed", "header_name"]
        ).selectExpr(
            "feed", "place + 1L AS column_no", "header_name", "max_length", "upload_id"
        )
        retained = warehouse.read_or_empty(
            tables.TEMPLATES, SCHEMAS[tables.TEMPLATES]
        ).filter(~col("feed").isin(feeds))
        return change.replace(tables.TEMPLATES, union_all([imported, retained]))


def _file_stem() -> Column:
    return file_names.stem("base_name")


def _filter_workbooks(uploads: DataFrame, condition: Column) -> DataFrame:
    return uploads.filter(condition & (file_names.extension("base_name") == "xlsx"))


def _select_latest_usable_files(
    files: DataFrame, is_usable: Column, default_error: str, change: Change
) -> DataFrame:
    """Return the latest usable file per stem. Log unusable files with their own error or ``default_error``."""
    findings_df = findings.build_unusable_file_findings(
        files.filter(~is_usable), coalesce("error", lit(default_error))
    )
    change.append(tables.FINDINGS, change.run.stamp(findings_df))
    return gate.filter_by_file_id(files, gate.get_latest_files(files.filter(is_usable)))


def _cell(column_name: Column) -> Column:
    return get("cells", headers.find_column_position("column_names", column_name) - 1)


def _read_dictionary_rows(inbox: Inbox) -> DataFrame:
    domain = regexp_replace("file_name", f"{DICTIONARY_SUFFIX}$", "")
    raw_header, cleaned_header = (
        concat(lit(prefix), lower(domain)) for prefix in ("raw_", "cleaned_")
    )
    update_value = _cell(lit(f"update_{DEVELOPER_DOMAIN.lower()}"))
    return (
        inbox.sheets("sheet_rows")
        .filter(array_contains("column_names", cleaned_header))
        .select(
            *("file_id", "row_no"),
            domain.alias("domain_name"),
            _cell(lit("sector")).alias("sector"),
            _cell(raw_header).alias("raw_value"),
            _cell(cleaned_header).alias("cleaned_value"),
            when(
                (domain == DEVELOPER_DOMAIN) & tidy(update_value).isNotNull(),
                update_value,
            ).alias("update_value"),
            lit(None).cast("timestamp_ntz").alias("last_update"),
        )
    )


def _read_column_widths(
    workbook: DataFrame, feeds: list[str], scratch: Scratch
) -> DataFrame:
    """Read the maximum length of each column for each feed.

    Each feed's sheet is opened as a separate file whose ID is the feed's index in ``feeds``.
    """
    feed_names = lit(feeds).cast("array<string>")
    feed_sheets = workbook.drop("upload_id").select(
        "*", posexplode(feed_names).alias("upload_id", "sheet")
    )
    sheet_rows = open_uploads(feed_sheets, scratch, col("sheet")).sheets("sheet_rows")
    width = number(_cell(lit("max_length")))
    is_valid = (width >= 1) & (width % 1 == 0)
    return sheet_rows.groupBy(
        get(feed_names, col("file_id").cast("int")).alias("feed"),
        _cell(lit("column_name")).alias("header_name"),
    ).agg(min_by(when(is_valid, width.try_cast("int")), "row_no").alias("max_length"))
