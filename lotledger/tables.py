"""Names of the warehouse tables shared across jobs. Each feed defines its own table name."""

# Base tables that seed the warehouse.
FACTS = "market_facts"
FEED_FACTS = "feed_facts"
PROJECTS = "projects"
DICTIONARY = "dictionary_entries"
CALENDAR = "calendar_days"
TEMPLATES = "template_columns"
NEWS = "news_articles"

# Archive of fact versions that were superseded long ago.
ARCHIVED_FACTS = "market_facts_archive"
# Versions that were withdrawn, or restored by a withdrawal. Withdrawn rows go to ``<table><WITHDRAWN_SUFFIX>``.
WITHDRAWALS = "withdrawals"
WITHDRAWN_SUFFIX = "_withdrawn"

# Load status and validation results for each file.
LOAD_LOG = "load_log"
ACCEPTED_ROWS = "accepted_rows"
REJECTED_ROWS = "rejected_rows"
FINDINGS = "findings"
MISSES_EXPORT = "missing_values_export"

# Control totals from the source files, and their reconciliation against the stored data.
CONTROL_LOG = "control_log"
AUDIT_RESULTS = "audit_results"
