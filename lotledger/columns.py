"""Column groups shared across the library."""

# A file ID is unique only within its source: a listing, an uploads table or the file system. The digest is a content
# hash of the file's cells, and is null for files that were decoded upstream.
FILE_LOCATION = ("file_source", "file_id")
FILE_IDENTITY = (*FILE_LOCATION, "file_digest")
# Source file metadata on every row. ``file_name`` is the file stem and ``file_date`` is the last-modified time.
FILE_COLUMNS = (*FILE_IDENTITY, "file_name", "file_date", "feed", "sector", "name_date")
ROW_KEY = ("file_id", "row_no")

# Sort keys that order files and rows from oldest to newest ("file order").
FILE_ORDER = ("file_date", "file_id")
ROW_ORDER = (*FILE_ORDER, "row_no")

VERSION = ("file_name", "import_date")
# Versions supersede each other when they share this key: the feed, the file stem and, for some feeds, the date.
SERIES_KEY = ("series_feed", "file_name", "series_date")
# Set only on late-arriving versions, which were never current: the import time of the newer file with the same stem.
SUPERSEDED_BY = "superseded_by"
FACT_GRAIN = ("project_key", "date_key")
# Sort key for deduplicating current facts with the same project and date. The last row takes precedence.
FACT_PRECEDENCE = ("import_date", "surrogate_id")
