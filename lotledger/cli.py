"""Command-line interface: ``python -m lotledger <command> --input DIR --warehouse DIR``."""

import argparse
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from lotledger import tables
from lotledger.feeds.market import (
    FOREIGN_INVESTMENT,
    SINGLE_PERIOD_FEEDS,
    STANDARD_FEEDS,
)
from lotledger.feeds.sectors import SECTORS
from lotledger.feeds.side import SIDE_FEEDS
from lotledger.feeds.spec import Feed
from lotledger.operators import versions
from lotledger.operators.dictionaries import DEVELOPER_DOMAIN
from lotledger.operators.joins import union_all
from lotledger.plans import (
    audit,
    corrections,
    dictionary_upkeep,
    indicators,
    ingest,
    news,
    publish,
    repair,
    review,
)
from lotledger.plans.history import History
from lotledger.plans.load import load_feeds, exclude_loaded_files
from lotledger.plans.master_sheets import import_dictionaries, import_templates
from lotledger.plans.named_tables import register_views
from lotledger.plans.side_tables import store_side_tables
from lotledger.plans.withdrawal import withdraw_loads
from lotledger.reports import (
    amenities,
    balances,
    investment,
    market,
    quality,
    summaries,
)
from lotledger.session import build_session
from lotledger.sinks.database import Database
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources import listing
from lotledger.sources.inbox import Inbox
from lotledger.sources.tables import SCHEMAS, TableCatalog
from lotledger.sources.uploads import open_uploads, read_folder
from lotledger.streaming.batches import arrivals
from lotledger.streaming.files import stream_loads
from lotledger.streaming.news import stream_news
from lotledger.streaming.uploads import Channel, stream_uploads, watch_folder

FEEDS = {feed.name: feed for feed in (*STANDARD_FEEDS, *SINGLE_PERIOD_FEEDS)}

# Report name -> (report function, fact reader, *warehouse tables passed as additional arguments).
REPORTS = {
    "trends": (market.market_trends, History.current, tables.PROJECTS, tables.CALENDAR),
    "summary": (
        summaries.summarize_market,
        History.current,
        tables.PROJECTS,
        tables.CALENDAR,
    ),
    "price-bands": (market.price_bands, History.current, tables.CALENDAR),
    "statuses": (
        market.status_spells,
        History.current,
        tables.PROJECTS,
        tables.CALENDAR,
    ),
    "current-facts": (market.current_facts, History.current),
    "history": (versions.version_history, History.rows),
    "last-changes": (versions.last_reload_changes, History.last_reloads),
    "double-counted": (quality.double_counted, History.current),
    "broken-links": (
        quality.broken_links,
        History.current,
        tables.PROJECTS,
        tables.CALENDAR,
    ),
    "balances": (balances.imbalances, History.current, tables.CALENDAR),
}


def _command(*arguments: tuple[str, dict]) -> Callable:
    """Mark a ``Commands`` method as a subcommand. Each command-specific argument is a (name, argparse kwargs) pair."""

    def decorator(method: Callable) -> Callable:
        method.arguments = arguments
        return method

    return decorator


_URL_ARG = ("url", {"help": "JDBC URL of the database"})
_UPLOADS_ARG = (
    "--uploads",
    {
        "default": "file_uploads",
        "help": "without --files: the input table that holds the files",
    },
)
_ARRIVALS_ARG = (
    "arrivals",
    {"help": "folder in which Parquet files with new rows appear"},
)
_EVERY_ARG = (
    "--every",
    {"help": "keep running with this pause between batches, such as '1 minute'"},
)


class Commands:
    """Subcommand handlers. Each handler's docstring is its help text, and its result is displayed or saved."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = build_session(options.master)
        self.inputs = TableCatalog(self.spark, options.input)
        self.warehouse = Warehouse(self.spark, options.warehouse, base=self.inputs)
        self.run = Run(options.run_id, options.time)
        self.feeds = [FEEDS[name] for name in options.feeds]

    @_command()
    def preflight(self) -> DataFrame:
        """Validate files without loading them."""
        return review.preflight(self.feeds, self._inbox, self.warehouse, self.run)

    @_command()
    def load(self) -> DataFrame:
        """Load files as new versions."""
        return load_feeds(self.feeds, self._inbox, self.warehouse, self.run)

    @_command(_UPLOADS_ARG)
    def ingest(self) -> DataFrame:
        """Ingest files from the uploads table or --files, quarantining unreadable ones."""
        sheet = self.options.sheet
        new_only = self.options.new_only
        return ingest.ingest_uploads(
            self.feeds,
            self._uploads(),
            self.warehouse,
            self.run,
            sheet,
            new_only=new_only,
        )

    @_command(_UPLOADS_ARG)
    def manual_changes(self) -> DataFrame:
        """Append manually maintained change log workbooks as is."""
        return ingest.load_manual_changes(self._uploads(), self.warehouse, self.run)

    @_command(_UPLOADS_ARG)
    def import_dictionaries(self) -> DataFrame:
        """Overwrite dictionaries with the contents of their workbooks."""
        return import_dictionaries(self._uploads(), self.warehouse, self.run)

    @_command(_UPLOADS_ARG)
    def import_templates(self) -> DataFrame:
        """Import expected headers and column widths from template workbooks."""
        return import_templates(self._uploads(), self.warehouse, self.run)

    @_command()
    def side_tables(self) -> None:
        """Store maps, shop lists, schools and case studies."""
        feeds_with_files = [
            feed for feed in SIDE_FEEDS if not self._inbox.files_of(feed).isEmpty()
        ]
        store_side_tables(feeds_with_files, self._inbox, self.warehouse, self.run)

    @_command()
    def findings(self) -> DataFrame:
        """Count the data quality issues in each main-sector file for its owner to review."""
        return review.report_findings(self._inbox, self.warehouse, self.run)

    @_command()
    def worklist(self) -> DataFrame:
        """Export the files that each editor still has to fix, and report who fixed the others."""
        return review.list_repairs(self.feeds, self._inbox, self.warehouse, self.run)

    @_command()
    def export_rejects(self) -> DataFrame:
        """Export the rows of invalid files as CSV."""
        return self._per_feed(review.export_rejects, self.feeds)

    @_command()
    def audit(self) -> DataFrame:
        """Reconcile the files' control totals with the stored data."""
        has_earlier_loads = tables.FEED_FACTS in self.warehouse
        audit_feeds = [
            feed
            for feed in self.feeds
            if feed.control and (feed.table in self.warehouse or has_earlier_loads)
        ]
        return audit.audit_feeds(audit_feeds, self._inbox, self.warehouse, self.run)

    @_command()
    def catch_up(self) -> None:
        """Process the backlog of main-sector files and corrections in arrival order."""
        corrections.process_backlog(self._inbox, self.warehouse, self.run)

    @_command(
        (
            "cut_off",
            {
                "type": datetime.fromisoformat,
                "help": "versions superseded by this time are archived",
            },
        )
    )
    def compact(self) -> DataFrame:
        """Archive old fact versions and compact small files."""
        repair.compact_facts(self.options.cut_off, self.warehouse, self.run)
        return repair.describe_tiers(self.warehouse)

    @_command()
    def adopt(self) -> None:
        """Copy existing facts, master data and news from the input into the warehouse, sorted and indexed."""
        repair.adopt_history(self.warehouse, self.run)

    @_command(
        (
            "start",
            {
                "type": datetime.fromisoformat,
                "help": "the first import time that is withdrawn",
            },
        ),
        (
            "end",
            {
                "type": datetime.fromisoformat,
                "help": "the first import time after that which stays",
            },
        ),
    )
    def withdraw(self) -> DataFrame:
        """Roll back the loads in a time range, making the previous versions current again."""
        return withdraw_loads(
            self.options.start, self.options.end, self.warehouse, self.run
        )

    @_command()
    def patch(self) -> DataFrame:
        """Apply corrections to stored facts."""
        return corrections.apply_patches(
            [sector.name for sector in SECTORS], self._inbox, self.warehouse, self.run
        )

    @_command(("--apply", {"action": "store_true", "help": "also move the facts"}))
    def key_changes(self) -> DataFrame:
        """Resolve requests to rename, move or reclassify projects."""
        crosswalk = corrections.resolve_key_changes(
            self._inbox, self.warehouse, self.run
        )
        return (
            corrections.apply_key_changes(self.warehouse, self.run)
            if self.options.apply
            else crosswalk
        )

    @_command()
    def merge_projects(self) -> DataFrame:
        """Remove empty and duplicate projects."""
        return repair.merge_duplicate_projects(self.warehouse, self.run)

    @_command()
    def propose(self) -> DataFrame:
        """Propose dictionary entries for the values that cause files to be rejected."""
        return self._per_feed(dictionary_upkeep.propose_entries, self.feeds)

    @_command(
        (
            "entries",
            {"help": "CSV with domain_name, sector, raw_value and cleaned_value"},
        )
    )
    def add_entries(self) -> None:
        """Add approved entries to the dictionaries."""
        dictionary_upkeep.add_entries(
            self._read_csv(self.options.entries), self.warehouse, self.run
        )

    @_command(
        ("--domain", {"default": DEVELOPER_DOMAIN}),
        ("--edits", {"help": "an exported edit sheet, filled in"}),
    )
    def apply_edits(self) -> DataFrame:
        """Apply a dictionary's pending edits."""
        edits = self._read_csv(self.options.edits) if self.options.edits else None
        return dictionary_upkeep.apply_pending_edits(
            self.options.domain, self.warehouse, self.run, edits
        )

    @_command()
    def retry(self) -> DataFrame:
        """Accept fuzzy dictionary matches and release the rejected files that then pass validation."""
        return self._per_feed(dictionary_upkeep.retry_rejects, self.feeds)

    @_command()
    def indicators(self) -> DataFrame:
        """Merge indicator files into their series."""
        indicators.merge_indicator_files(self._inbox, self.warehouse, self.run)
        return indicators.read_current_series(self.warehouse)

    @_command()
    def news(self) -> DataFrame:
        """Load new articles from fetched pages."""
        return news.load_news(self.inputs["news_pages"], self.warehouse, self.run)

    @_command(_ARRIVALS_ARG, _EVERY_ARG)
    def watch_files(self) -> None:
        """Load files as new rows arrive in the file listing."""
        listing_stream = arrivals(
            self.spark, self.options.arrivals, SCHEMAS["source_files"]
        )
        stream_loads(
            self.feeds,
            listing_stream,
            self._fresh_inbox,
            self.warehouse,
            every=self.options.every,
        ).awaitTermination()

    @_command(
        ("folder", {"help": "folder under which CSV and XLSX files appear"}), _EVERY_ARG
    )
    def watch_folder(self) -> None:
        """Load raw files as they arrive in a folder."""
        watch_folder(
            self.feeds, self.options.folder, self.warehouse, every=self.options.every
        ).awaitTermination()

    @_command(_ARRIVALS_ARG, _UPLOADS_ARG, _EVERY_ARG)
    def watch_uploads(self) -> None:
        """Load raw files as new rows arrive in an uploads table."""
        channel = Channel(
            arrivals(self.spark, self.options.arrivals, SCHEMAS["file_uploads"]),
            self.feeds,
        )
        source = self.options.uploads
        trigger_interval = self.options.every
        stream_uploads(
            {source: channel}, self.warehouse, source, trigger_interval
        ).awaitTermination()

    @_command(_ARRIVALS_ARG, _EVERY_ARG)
    def watch_news(self) -> None:
        """Load new articles as fetched pages arrive."""
        pages = arrivals(self.spark, self.options.arrivals, SCHEMAS["news_pages"])
        stream_news(pages, self.warehouse, every=self.options.every).awaitTermination()

    @_command(_URL_ARG)
    def pull(self) -> None:
        """Import dictionaries and projects from an SQL database."""
        publish.pull_master_data(
            Database(self.spark, self.options.url), self.warehouse, self.run
        )

    @_command(_URL_ARG)
    def publish(self) -> DataFrame:
        """Sync dictionaries, projects and facts to an SQL database."""
        database = Database(self.spark, self.options.url)
        publish.publish(self.warehouse, database)
        return publish.compare_row_counts(self.warehouse, database)

    @_command(("name", {"choices": REPORTS}))
    def report(self) -> DataFrame:
        """Run a report on the stored facts."""
        build_report, read_facts, *table_names = REPORTS[self.options.name]
        return build_report(
            read_facts(History(self.warehouse)), *map(self.warehouse.read, table_names)
        )

    @_command()
    def amenities(self) -> DataFrame:
        """Find each project's nearest school and route point."""
        return amenities.find_nearest_amenities(
            self.warehouse.read(tables.PROJECTS), self._inbox, Scratch(self.spark)
        )

    @_command(
        (
            "statement",
            {"help": "such as 'SELECT sum(nla) FROM office_current', or 'SHOW VIEWS'"},
        )
    )
    def sql(self) -> DataFrame:
        """Run SQL against the warehouse's published views."""
        register_views(self.warehouse)
        return self.spark.sql(self.options.statement)

    @_command()
    def inflows(self) -> DataFrame:
        """Report foreign investment per quarter."""
        registrations = History.of(FOREIGN_INVESTMENT, self.warehouse).current()
        return investment.compute_quarterly_inflows(
            registrations, self.warehouse.read(tables.CALENDAR)
        )

    @_command(("table", {}))
    def show(self) -> DataFrame:
        """Read a warehouse table."""
        return self.warehouse.read(self.options.table)

    def _per_feed(
        self,
        job: Callable[[Feed, Inbox, Warehouse, Run], DataFrame],
        feeds: Sequence[Feed],
    ) -> DataFrame:
        return union_all(
            job(feed, self._inbox, self.warehouse, self.run) for feed in feeds
        )

    def _read_csv(self, path: str) -> DataFrame:
        return self.spark.read.csv(path, header=True, escape='"', multiLine=True)

    def _uploads(self) -> DataFrame:
        """Read uploads from the input table or --files.

        With --quarter, folders for other areas and periods are pruned without being listed.
        """
        options = self.options
        if not options.files:
            return self.inputs[options.uploads]
        manifest = self._read_csv(options.editors) if options.editors else None
        if not options.quarter:
            return read_folder(self.spark, options.files, manifest=manifest)
        filter_args = (options.areas, *options.quarter)
        candidate_files = read_folder(
            self.spark, options.files, listing.leads_to_quarter(*filter_args), manifest
        )
        return listing.files_of_quarter(candidate_files, *filter_args)

    def _fresh_inbox(self) -> Inbox:
        if self.options.files:
            return open_uploads(
                self._uploads(),
                Scratch(self.spark),
                self.options.sheet,
                read_dates=True,
            )
        return Inbox(TableCatalog(self.spark, self.options.input))

    @cached_property
    def _inbox(self) -> Inbox:
        """Return the inbox filtered to the requested files, printing any unmatched names and search terms."""
        inbox, options = self._fresh_inbox(), self.options
        if options.names:
            routes = listing.route_names(
                listing.parse_manifest(self.spark, options.names), inbox.files
            )
            for name, folder in listing.not_found(routes).collect():
                print(f"Not found: {name} in {folder}")
            inbox = inbox.only(routes)
        if options.quarter:
            quarter_files = listing.files_of_quarter(
                inbox.files, options.areas, *options.quarter
            )
            for term in listing.unmatched_terms(quarter_files, options.areas):
                print(f"No area matches: {term}")
            inbox = inbox.only(quarter_files)
        return (
            exclude_loaded_files(inbox, self.warehouse).settled(Scratch(self.spark))
            if options.new_only
            else inbox
        )


def _quarter(text: str) -> tuple[int, int]:
    if not (match := re.fullmatch(r"([0-9]{4})Q([1-4])", text.upper())):
        raise argparse.ArgumentTypeError("write a quarter like 2024Q1")
    return int(match[1]), int(match[2])


def _parser() -> argparse.ArgumentParser:
    default_run = Run()
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--input", required=True, help="folder of input tables; never written to"
    )
    shared.add_argument("--warehouse", required=True, help="folder of the warehouse")
    shared.add_argument(
        "--output",
        help="new folder to write the result to, as Parquet, instead of showing its start",
    )
    shared.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; default: that of spark-submit",
    )
    shared.add_argument(
        "--run-id", default=default_run.id, help="repeat an id to retry a run"
    )
    shared.add_argument(
        "--time",
        type=datetime.fromisoformat,
        default=default_run.time,
        help="import time, UTC",
    )
    shared.add_argument(
        "--feeds",
        nargs="+",
        choices=FEEDS,
        default=[feed.name for feed in STANDARD_FEEDS],
    )
    shared.add_argument(
        "--files",
        help="work on this folder of CSV and XLSX files instead of the input's listing",
    )
    shared.add_argument(
        "--editors",
        help="with --files: CSV with the folder, base_name and modified_by of each",
    )
    shared.add_argument(
        "--sheet", help="the sheet to read from workbooks; default: the first"
    )
    shared.add_argument("--names", help="only these files, separated by semicolons")
    shared.add_argument(
        "--quarter", type=_quarter, help="only files of this quarter, such as 2024Q1"
    )
    shared.add_argument(
        "--areas",
        nargs="+",
        default=[""],
        help="with --quarter: only areas containing these texts",
    )
    shared.add_argument(
        "--new-only",
        action="store_true",
        help="skip files that were loaded and have not changed",
    )

    parser = argparse.ArgumentParser(prog="lotledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "arguments"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), parents=[shared], help=method.__doc__
            )
            subparser.set_defaults(method=method)
            for arg_name, kwargs in method.arguments:
                subparser.add_argument(arg_name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    result = options.method(Commands(options))
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show()
