"""Stream records from ARC and WARC files, holding one in memory at a time. Header fields are parsed in Spark.

Tasks open files through Arrow, so paths may be local or on any file system that Arrow supports.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from uuid import uuid4

from pyarrow.fs import FileSystem

_READ_CHUNK_BYTES = 1 << 20
# Larger blocks are loaded into memory only after their declared length has been validated.
_UNCHECKED_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"

_ARC_DATE = re.compile(rb" \d{8,17} ")
_ARC_LENGTH = re.compile(rb" (\d{1,18})\r?\n")
_ARC_START = re.compile(rb" \d{8,17} [^\n]{0,4096} \d{1,18}\r?\n")
_WARC_START = re.compile(rb"(?m)^WARC/\d")
_WARC_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})\s*$")
_NEXT_LINE = re.compile(rb"\s*+([^\n]+\n)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class ArchiveRecord(NamedTuple):
    """A record's header and content block. The block starts at ``offset`` in the uncompressed file.

    ``fault`` is ``truncated`` if the declared length runs past the end of the file, ``bad_length`` if it ends mid-line
    or inside a later record, ``unframed`` for bytes outside any record, or ``unreadable`` if decompression fails, in
    which case the rest of the file is skipped. A record with a fault has an empty block.
    """

    offset: int
    header: bytes
    block: bytes
    fault: str | None = None


def iter_records(path: str, is_warc: bool) -> Iterator[ArchiveRecord]:
    """Yield the records in a file. After a corrupt record, scanning resumes immediately after its header."""
    read_header, start_pattern = (
        (_parse_warc_header, _WARC_START)
        if is_warc
        else (_parse_arc_header, _ARC_START)
    )
    offset, is_resyncing = 0, False
    with opened(path) as stream:
        try:
            while line := stream.readline(_UNCHECKED_BYTES):
                header, length = read_header(line, stream)
                offset += len(header)
                if length is not None:
                    block, fault = _block(stream, offset, length, start_pattern)
                    yield ArchiveRecord(offset, header, block, fault)
                    offset, is_resyncing = offset + len(block), fault is not None
                elif line.strip() and not is_resyncing:
                    yield ArchiveRecord(offset - len(header), b"", b"", "unframed")
                    is_resyncing = True
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield ArchiveRecord(offset, b"", b"", "unreadable")


@contextmanager
def opened(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    file_system, file_path = FileSystem.from_uri(path)
    with io.BufferedReader(
        file_system.open_input_file(file_path), _READ_CHUNK_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def write_records(path: str, records: Iterable[bytes]) -> None:
    """Write records to a file atomically. If the path ends in ``.gz``, each record is a separate gzip member."""
    file_system, file_path = FileSystem.from_uri(path)
    parent_dir = file_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_CHUNK_BYTES
    ) as stream:
        for record in records:
            stream.write(
                gzip.compress(record, compresslevel=1, mtime=0)
                if file_path.endswith(".gz")
                else record
            )
    file_system.move(temp_path, file_path)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. A non-HTTP block is returned entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        blank_line.end() if (blank_line := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_arc_header(line: bytes, _: BinaryIO) -> tuple[bytes, int | None]:
    length_match = _ARC_DATE.search(line) and _ARC_LENGTH.search(line)
    return line, int(length_match[1]) if length_match else None


def _parse_warc_header(line: bytes, stream: BinaryIO) -> tuple[bytes, int | None]:
    if not line.startswith(b"WARC/"):
        return line, None
    lines = [line]
    while lines[-1].strip():
        lines.append(stream.readline())
    length_match = _WARC_LENGTH.search(header := b"".join(lines))
    return header, int(length_match[1]) if length_match else None


def _block(
    stream: BinaryIO, offset: int, length: int, start_pattern: re.Pattern
) -> tuple[bytes, str | None]:
    """Read and validate the block at the current position. If invalid, rewind to ``offset`` and return the fault."""
    block = last_chunk = stream.read(min(length, _UNCHECKED_BYTES))
    remaining = length - len(block)
    while remaining and (last_chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        remaining -= len(last_chunk)
    lookahead = stream.peek(1)
    at_line_boundary = lookahead[:1] in b"\r\n" or last_chunk.endswith(b"\n")
    next_line = _NEXT_LINE.match(lookahead)
    overlaps_next_record = (
        next_line
        and not start_pattern.search(next_line[1])
        and start_pattern.search(block)
    )
    if remaining or not at_line_boundary or overlaps_next_record:
        stream.seek(offset)
        return b"", "truncated" if remaining else "bad_length"
    if len(block) < length:
        stream.seek(offset)
        block = stream.read(length)
    return block, None
