"""Archive tests using synthetic ARC files, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import tracemalloc
import uuid
import zlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lotledger.llm.archive_files import iter_records
from lotledger.llm.archives import convert_arc, read_warc, resolve_revisits
from tests.llm.corpus import with_clashing_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_HEADER_PAYLOAD = b"\n\nhttp://decoy.test/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, block, date="19990102030405", content_type="text/html", length=None
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block) if length is None else length}\n"
    return header.encode() + block + b"\n"


def make_version_block(version):
    block = f"{version} 0 test\nURL and so on\n".encode()
    return make_arc_record(
        version, "filedesc://old.arc", block, content_type="text/plain"
    )


def make_listing_df(spark, paths):
    return with_clashing_columns(
        spark.createDataFrame([(path and str(path),) for path in paths], "path string")
    )


@pytest.fixture
def convert(spark, scratch, tmp_path):
    def run(*contents, **options):
        paths = [tmp_path / f"old-{i}.arc" for i in range(len(contents))]
        for path, content in zip(paths, contents, strict=True):
            path.write_bytes(content)
        files_df, faults_df = convert_arc(
            make_listing_df(spark, [*paths, *paths, None]),
            str(tmp_path / "new"),
            scratch,
            **options,
        )
        return read_warc(files_df).orderBy("archive", "offset").collect(), [
            row.fault for row in sorted(faults_df.collect())
        ]

    return run


def test_arc_v1_and_v2_round_trip_with_generated_warc_headers(convert, tmp_path):
    large_payload = bytes(range(256)) * 40_000
    v1_archive = make_version_block(1) + make_arc_record(
        1,
        "http://a.test/a b",
        HTTP_HEADERS + FAKE_HEADER_PAYLOAD,
        content_type="text/html; charset=x",
    )
    v1_archive += make_arc_record(
        1, "dns:a.test", b"a.test. 60 IN A 192.0.2.1", "199901020304", "text/dns"
    )
    v2_records = [
        make_version_block(2),
        make_arc_record(2, "ftp://b.test/f", large_payload, content_type="no-type"),
    ]
    records, faults = convert(v1_archive, b"".join(map(gzip.compress, v2_records)))
    captures = [row for row in records if row.record_type != "warcinfo"]
    assert (len(records), faults, {row.fault for row in records}) == (5, [], {None})
    assert [
        (row.record_type, row.url, row.captured_at, row.payload) for row in captures
    ] == [
        (
            "response",
            "http://a.test/a%20b",
            datetime(1999, 1, 2, 3, 4, 5),
            FAKE_HEADER_PAYLOAD,
        ),
        (
            "response",
            "dns:a.test",
            datetime(1999, 1, 2, 3, 4),
            b"a.test. 60 IN A 192.0.2.1",
        ),
        ("resource", "ftp://b.test/f", datetime(1999, 1, 2, 3, 4, 5), large_payload),
    ]
    uuid_name = f"{tmp_path}/old-0.arc#{v1_archive.index(HTTP_HEADERS)}"
    digests = [
        base64.b32encode(hashlib.sha1(content).digest()).decode()
        for content in (FAKE_HEADER_PAYLOAD, HTTP_HEADERS + FAKE_HEADER_PAYLOAD)
    ]
    assert captures[0].header.split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date: 1999-01-02T03:04:05Z",
        "WARC-Target-URI: http://a.test/a%20b",
        "WARC-IP-Address: 192.0.2.1",
        f"WARC-Payload-Digest: sha1:{digests[0]}",
        f"WARC-Block-Digest: sha1:{digests[1]}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(HTTP_HEADERS + FAKE_HEADER_PAYLOAD)}",
        "",
        "",
    ]
    first_member = zlib.decompressobj(wbits=31).decompress(
        Path(records[0].archive).read_bytes()
    )
    assert first_member == records[0].header.encode() + records[0].payload + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("min_revisit_bytes", "last_type"), [(0, "revisit"), (1, "response")]
)
def test_duplicate_payloads_refer_to_earliest_capture(
    convert, min_revisit_bytes, last_type
):
    later, earlier = (
        make_arc_record(1, "http://a.test/", HTTP_HEADERS + b"same", date)
        for date in ("20010101000000", "20000101000000")
    )
    empty = make_arc_record(1, "http://b.test/", HTTP_HEADERS)
    records, _ = convert(
        later,
        earlier + earlier + empty + empty,
        min_revisit_bytes=min_revisit_bytes,
        bytes_per_file=200,
    )
    assert [row.record_type for row in records] == [
        "revisit",
        "response",
        "revisit",
        "response",
        last_type,
    ]
    assert {
        (row.refers_to, row.payload, row.http_head) for row in (records[0], records[2])
    } == {(records[1].record_id, b"", HTTP_HEADERS.decode())}
    assert "WARC-Refers-To-Date: 2000-01-01T00:00:00Z" in records[0].header
    assert len({row.record_id for row in records}) == 5
    assert len({row.archive for row in records}) > 2


def test_reports_corrupt_records_and_converts_valid_ones(convert):
    def make_valid_record(name):
        return make_arc_record(1, f"http://{name}.test/", HTTP_HEADERS + name.encode())

    corrupt_archive = (
        make_valid_record("a")
        + b"stray\nlines\n"
        + make_arc_record(1, "http://x.test/", b"longer than declared", length=4)
        + make_valid_record("b")
    )
    corrupt_archive += (
        make_arc_record(1, "http://x.test/", b"x", date="19991399000000")
        + make_arc_record(2, "http://x.test/", b"x")
        + make_valid_record("c")
    )
    corrupt_archive += make_arc_record(1, "http://x.test/", b"cut", length=10**17)
    records, faults = convert(
        corrupt_archive,
        gzip.compress(make_valid_record("d"))
        + gzip.compress(make_valid_record("x"))[:-30],
        b"",
    )
    assert [row.payload for row in records] == [b"a", b"b", b"c", b"d"]
    assert faults == [
        "unframed",
        "bad_length",
        "bad_header",
        "bad_header",
        "truncated",
        "unreadable",
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("length", [10**17, 20_000_000, *range(40_200, 40_204), 7])
def test_invalid_length_affects_one_record_and_uses_bounded_memory(
    tmp_path, pack, length
):
    body = HTTP_HEADERS + b"abc\n" * 10_000
    valid_record = pack(make_arc_record(1, "http://a.test/", body))
    invalid_record = pack(make_arc_record(1, "http://x.test/", body, length=length))
    (tmp_path / "old.arc").write_bytes(
        valid_record + invalid_record + valid_record * 1000
    )
    tracemalloc.start()
    is_intact = [
        record.block == body and not record.fault
        for record in iter_records(str(tmp_path / "old.arc"), is_warc=False)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert is_intact == [True, False, *[True] * 1000]
    assert peak_bytes < 16 << 20


def test_revisits_resolve_to_original_payloads(spark, scratch, data_dir, tmp_path):
    payloads = [
        (page.html or "").encode()
        for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    ]
    pages = {
        f"http://a.test/{i}": payload
        for i, payload in enumerate([*payloads, *payloads[:3]])
    }
    (tmp_path / "old.arc").write_bytes(
        b"".join(
            make_arc_record(1, url, HTTP_HEADERS + payload)
            for url, payload in pages.items()
        )
    )
    expected, first_url_by_payload = set(), {}
    for url, payload in pages.items():
        type_and_original_url = (
            ("response", None)
            if first_url_by_payload.setdefault(payload, url) == url
            else ("revisit", first_url_by_payload[payload])
        )
        expected.add(
            (
                url,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_original_url,
                None,
            )
        )
    records_df = read_warc(
        convert_arc(
            make_listing_df(spark, [tmp_path / "old.arc"]),
            str(tmp_path / "new"),
            scratch,
        )[0]
    )
    assert set(resolve_revisits(records_df, col("url"), scratch).collect()) == expected
    unresolved_df = resolve_revisits(
        records_df.filter("record_type = 'revisit'"), col("url"), scratch
    )
    assert {row[1:] for row in unresolved_df.collect()} == {
        (None, None, "revisit", None, "unresolved")
    }


def test_tampered_block_fails_digest_check(spark, convert, tmp_path):
    (record,), _ = convert(
        make_arc_record(1, "http://a.test/", HTTP_HEADERS + b"original")
    )
    tampered_path = tmp_path / "altered.warc"
    tampered_path.write_bytes(
        gzip.decompress(Path(record.archive).read_bytes()).replace(
            b"original", b"tampered"
        )
    )
    assert [
        row.fault
        for row in read_warc(make_listing_df(spark, [tampered_path])).collect()
    ] == ["bad_digest"]


def test_handles_empty_input_and_rejects_existing_output(convert):
    assert convert() == ([], [])
    convert(make_version_block(1))
    with pytest.raises(FileExistsError):
        convert(make_version_block(1))
