"""Convert legacy ARC web archives to WARC 1.1, and read WARC files.

Conversion reads the archives twice and never shuffles payloads. The first pass indexes the records and their digests.
Spark then parses the header lines, finds duplicate payloads across all archives and builds the WARC headers. The
second pass writes each new header followed by its block.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    min_by,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from lotledger.llm.archive_files import (
    ArchiveRecord,
    iter_records,
    opened,
    sha1_base32,
    split_http,
    write_records,
)
from lotledger.llm.batches import BATCH_BYTES, map_partitions
from lotledger.operators.joins import join_null_safe
from lotledger.sinks.folders import Location
from lotledger.sinks.scratch import Scratch

# Header line patterns by ARC version. Both start with URL, IP address, date and content type, and end with the length.
# In between, version 2 adds the result code, checksum, location, offset and file name. Legacy URLs may contain spaces.
ARC_HEADER_PATTERNS = {
    1: r"^(\S.*?) (\S+) (\d{8,17}) ([^\s;]*(?:; ?[^\s;]*)*) \d+$",
    2: r"^(\S.*?) (\S+) (\d{8,17}) ([^\s;]*(?:; ?[^\s;]*)*) (?:-|\d+) \S+ \S+ (?:-|\d+) \S+ \d+$",
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARC_RECORD_SCHEMA = (
    "archive string, offset bigint, fault string, version int, header string, http_head string, head_bytes bigint, "
    "payload_bytes bigint, block_digest string, head_digest string, payload_digest string"
)
_WARC_RECORD_SCHEMA = (
    "archive string, offset bigint, fault string, header string, http_head string, payload binary, "
    "block_digest string, payload_digest string"
)


def index_arc(archives_df: DataFrame) -> DataFrame:
    """Index the plain or gzipped ARC files in the ``path`` column, returning one row per record without its payload.

    Each row has sizes, digests, the block's ``archive`` and ``offset``, ``url``, ``ip_address``, ``captured_at`` in
    UTC, ``content_type`` and ``http_head`` if present. Corruption is reported in ``fault``, using the values from
    ``ArchiveRecord``, or ``bad_header`` if the header does not match the file's ARC version or has an invalid date.
    Null paths are ignored and duplicate paths are read once.
    """

    def extract_field(group: int) -> Column:
        by_version = (
            when(col("version") == version, regexp_extract("header", pattern, group))
            for version, pattern in ARC_HEADER_PATTERNS.items()
        )
        return nullif(coalesce(*by_version), lit(""))

    timestamp_digits = rpad(extract_field(3), 14, "0")
    iso_time = regexp_replace(
        timestamp_digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    parsed_df = _read_records(archives_df, _parse_arc, _ARC_RECORD_SCHEMA).withColumns(
        {
            "url": replace(extract_field(1), lit(" "), lit("%20")),
            "ip_address": extract_field(2),
            "captured_at": iso_time.try_cast("timestamp_ntz"),
            "content_type": extract_field(4),
        }
    )
    return parsed_df.withColumn(
        "fault", coalesce("fault", when(isnull("captured_at"), "bad_header"))
    ).drop("header")


def convert_arc(
    archives_df: DataFrame,
    output_dir: str,
    scratch: Scratch,
    precedence: Sequence[Column | str] = ("captured_at",),
    min_revisit_bytes: int = 0,
    bytes_per_file: int = 1 << 28,
) -> tuple[DataFrame, DataFrame]:
    """Write the records from ``index_arc`` as ``.warc.gz`` files to ``output_dir``, which must be new or empty.

    A file's version block becomes ``warcinfo``, an HTTP or DNS response becomes ``response``, and anything else becomes
    ``resource``. Response payloads of at least ``min_revisit_bytes`` (including empty ones when it is 0) are
    deduplicated: the first response keeps the payload, and the rest become ``revisit`` records that reference it and
    contain only their HTTP headers. Duplicates are ordered by ``precedence``, with ties broken by archive and offset.
    Record ids are name-based UUIDs of archive and offset, so a retried task writes the same bytes to the same path.
    Archives are split every ``bytes_per_file`` bytes of content, always at record boundaries. Empty archives or empty
    input produce no files. Columns other than ``path`` are ignored.

    Returns:
        A DataFrame of the files written (``path``, ``n_records``) and a DataFrame of the corrupt records that could
        not be converted (``archive``, ``offset``, ``fault``).
    """
    if Location(archives_df.sparkSession, output_dir).children():
        raise FileExistsError(output_dir)
    records_df = scratch.keep(
        index_arc(archives_df).withColumn("record_id", _build_record_id())
    )
    is_response = (col("head_bytes") > 0) | col("url").startswith("dns:")
    record_type = (
        when(col("url").startswith("filedesc:"), "warcinfo")
        .when(is_response, "response")
        .otherwise("resource")
    )
    valid_df = records_df.filter("fault IS NULL").withColumn("type", record_type)

    dedup_keys = ["type", "payload_digest", "payload_bytes"]
    sort_key = struct(*precedence, "archive", "offset")
    first_record = min_by(struct("record_id", "url", "captured_at"), sort_key).alias(
        "original"
    )
    eligible_df = valid_df.filter(
        (col("type") == "response") & (col("payload_bytes") >= min_revisit_bytes)
    )
    duplicates_df = (
        eligible_df.groupBy(*dedup_keys)
        .agg(first_record, count("*").alias("copies"))
        .filter("copies > 1")
    )
    classified_df = join_null_safe(valid_df, duplicates_df, dedup_keys).withColumn(
        "type", expr("if(original.record_id <> record_id, 'revisit', type)")
    )
    with_length_df = classified_df.withColumn(
        "length", expr("head_bytes + if(type = 'revisit', 0, payload_bytes)")
    )
    part = expr(f"offset DIV {bytes_per_file}").alias("part")
    write_plan_df = with_length_df.select(
        "archive",
        part,
        "offset",
        "length",
        _build_warc_header().cast("binary").alias("header"),
    )
    files_df = write_plan_df.groupBy("archive", "part").applyInArrow(
        lambda write_plan: _write_warc(write_plan, output_dir),
        "path string, n_records bigint",
    )
    return scratch.keep(files_df), records_df.filter("fault IS NOT NULL").select(
        "archive", "offset", "fault"
    )


def read_warc(archives_df: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files in the ``path`` column, returning one row per record.

    Each row has ``archive``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``captured_at``, the
    full ``header``, ``http_head`` if present, the ``payload`` and its base32 SHA-1 ``payload_digest``. A revisit's
    payload is empty because it is stored in the referenced record. ``fault`` uses the values from ``ArchiveRecord``,
    or ``bad_digest`` if the block does not match its declared SHA-1.

    Null paths are ignored and duplicate paths are read once. Empty files or empty input produce no rows. Records are
    read in full regardless of size, and columns other than ``path`` are ignored.
    """

    def extract_field(name: str) -> Column:
        return nullif(
            regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), lit("")
        )

    declared_digest = regexp_extract(
        extract_field("WARC-Block-Digest"), "^sha1:([A-Z2-7]{32})$", 1
    )
    has_digest_mismatch = (declared_digest != "") & (
        declared_digest != col("block_digest")
    )
    return _read_records(archives_df, _parse_warc, _WARC_RECORD_SCHEMA).select(
        "archive",
        "offset",
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Refers-To").alias("refers_to"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").try_cast("timestamp_ntz").alias("captured_at"),
        *("header", "http_head", "payload", "payload_digest"),
        coalesce("fault", when(has_digest_mismatch, "bad_digest")).alias("fault"),
    )


def resolve_revisits(
    records_df: DataFrame, label: Column, scratch: Scratch
) -> DataFrame:
    """Return the payload size and digest of each capture from ``read_warc``, resolving revisits to their originals.

    Each row has ``label`` (evaluated on the record), ``payload_bytes``, ``payload_digest``, ``record_type``, ``fault``
    and ``refers_to`` (the label of a revisit's original). A revisit whose original is missing or corrupt gets nulls
    and the fault ``unresolved``. Corrupt records are retained with their fault. Payloads are not shuffled.
    """
    payload_size = octet_length("payload").cast("bigint").alias("payload_bytes")
    metadata = struct(label.alias("label"), payload_size, "payload_digest").alias("own")
    captures_df = records_df.filter("record_type IS DISTINCT FROM 'warcinfo'")
    metadata_df = scratch.keep(
        captures_df.select(metadata, "record_type", "record_id", "refers_to", "fault")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    valid_df = metadata_df.filter(~is_revisit & isnull("fault")).dropna(
        subset="record_id"
    )
    originals_df = valid_df.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("own").alias("original")
    )
    revisits_df = join_null_safe(
        metadata_df.filter(is_revisit), originals_df, "refers_to"
    )
    resolved_metadata = when(is_revisit, col("original")).otherwise(col("own"))
    return revisits_df.unionByName(
        metadata_df.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "own.label",
        *(
            resolved_metadata[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.label").alias("refers_to"),
        coalesce("fault", when(is_revisit & isnull("original"), "unresolved")).alias(
            "fault"
        ),
    )


def _build_record_id() -> Column:
    """Build a version 5 UUID in the URL namespace from the archive path and offset."""
    name = concat_ws("#", "archive", "offset").cast("binary")
    hex_digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(hex_digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _build_warc_header() -> Column:
    def format_timestamp(column: str) -> Column:
        return concat(replace(col(column).cast("string"), lit(" "), lit("T")), lit("Z"))

    is_revisit = col("type") == "revisit"
    is_capture = col("type") != "warcinfo"
    declared_type = when(col("content_type").contains("/"), col("content_type"))
    fields = {
        "WARC-Type": col("type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": format_timestamp("captured_at"),
        "WARC-Target-URI": when(is_capture, col("url")),
        "WARC-IP-Address": when(
            is_capture & ~col("ip_address").isin("-", "0", "0.0.0.0"), col("ip_address")
        ),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(
            is_revisit, format_timestamp("original.captured_at")
        ),
        "WARC-Payload-Digest": when(is_capture, expr("'sha1:' || payload_digest")),
        "WARC-Block-Digest": expr(
            "'sha1:' || if(type = 'revisit', head_digest, block_digest)"
        ),
        "Content-Type": when(
            col("head_bytes") > 0, "application/http;msgtype=response"
        ).otherwise(declared_type),
        "Content-Length": col("length").cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _read_records(
    archives_df: DataFrame,
    parse_file: Callable[[str], Iterator[tuple[ArchiveRecord, tuple]]],
    schema: str,
) -> DataFrame:
    """Distribute the files across tasks, which emit their records in size-bounded batches."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record, values in parse_file(path):
                rows.append((path, record.offset, record.fault, *values))
                if (
                    buffered_bytes := buffered_bytes
                    + len(record.header)
                    + len(record.block)
                ) > 4 * BATCH_BYTES:
                    yield zip(*rows, strict=True)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows, strict=True)

    # Set the partition count explicitly; otherwise AQE would coalesce the tiny path rows into a single task.
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return map_partitions(
        archives_df.select("path").dropna().distinct().repartition(num_partitions),
        read_partition,
        schema,
    )


def _decode_text(content: bytes) -> str:
    return content.decode(errors="replace")


def _parse_arc(path: str) -> Iterator[tuple[ArchiveRecord, tuple]]:
    """Parse an ARC file. Each version block applies to the records after it; concatenated files have several."""
    version = 1
    for record in iter_records(path, is_warc=False):
        if record.header.startswith(b"filedesc:") and record.block[:1].isdigit():
            version = int(record.block[:1])
        head, payload = split_http(record.block)
        digests = map(sha1_base32, (record.block, head, payload))
        yield record, (
            version,
            _decode_text(record.header.rstrip()),
            _decode_text(head),
            len(head),
            len(payload),
            *digests,
        )


def _parse_warc(path: str) -> Iterator[tuple[ArchiveRecord, tuple]]:
    for record in iter_records(path, is_warc=True):
        head, payload = split_http(record.block)
        yield record, (
            _decode_text(record.header),
            _decode_text(head),
            payload,
            sha1_base32(record.block),
            sha1_base32(payload),
        )


def _write_warc(write_plan: pa.Table, output_dir: str) -> pa.Table:
    archive = write_plan["archive"][0].as_py()
    part = write_plan["part"][0].as_py()
    stem = archive.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    path = f"{output_dir}/{stem}-{hashlib.sha1(archive.encode()).hexdigest()[:16]}-{part:05}.warc.gz"

    def serialize_records() -> Iterator[bytes]:
        with opened(archive) as stream:
            for batch in (
                write_plan.select(["offset", "length", "header"])
                .sort_by("offset")
                .to_batches(1024)
            ):
                for record in batch.to_pylist():
                    stream.seek(record["offset"])
                    yield record["header"] + stream.read(record["length"]) + b"\r\n\r\n"

    write_records(path, serialize_records())
    return pa.table({"path": [path], "n_records": [len(write_plan)]})
