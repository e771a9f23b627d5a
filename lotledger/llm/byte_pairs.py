"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into slightly overlapping chunks that can be pre-tokenised independently in any task. A scan that
starts mid-word resynchronises with the full-text scan after one or two pre-tokens. Adjacent chunks can therefore agree
on a split point in the middle of their overlap, and each encodes the pre-tokens on its own side.
"""

import base64
import re
import sys
from array import array
from bisect import bisect_left
from collections.abc import Iterable
from functools import cache, cached_property, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from lotledger.llm.batches import split_oversized_batch, derive
from lotledger.llm.documents import DOCUMENT_KEY, select_keyed_text

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Half of these fall on each side of a split point, keeping it away from pre-tokens distorted by the chunk edges.
_MIN_PIECES_IN_OVERLAP = 8
_LONGEST_CHARACTER_BYTES = 4
_REMEMBERED_CHARS = 2_000_000


class BytePairEncoding:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file. Token ids match tiktoken's, without special tokens.

    Args:
        ranks_path: path to the rank file, which only needs to exist on the driver.
        pattern: pre-tokenisation regex. Must match every character and must not use lookbehind.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        lines = map(bytes.split, Path(ranks_path).read_bytes().strip().splitlines())
        ranks = spark.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self._codec = _Codec(ranks, pattern, _letters_unknown_to_tiktoken())

    def encode(
        self, docs: DataFrame, chunk_bytes: int = 32_768, overlap_bytes: int = 1024
    ) -> DataFrame:
        """Return each document's ``doc_id``, ``digest`` and token ``ids`` (empty for null or empty text).

        The result is independent of chunk size. Single-chunk texts need no reassembly and are not shuffled. If adjacent
        chunks share no boundary, e.g. inside a very long word, the whole text is re-encoded in one pass. Returns one
        row per input row, including rows with null or duplicate ids. Other columns are ignored.
        """
        overlap_bytes = max(overlap_bytes, _LONGEST_CHARACTER_BYTES)
        if overlap_bytes > chunk_bytes:
            raise ValueError("The overlap must be no longer than a chunk.")
        last_index = expr(
            f"greatest(octet_length(text) - {overlap_bytes} - 1, 0) DIV {chunk_bytes}"
        )
        texts = select_keyed_text(docs).select(
            *DOCUMENT_KEY,
            col("text").cast("binary").alias("data"),
            last_index.alias("last"),
        )
        encode_chunks = partial(self._codec.encode_chunks, overlap_bytes=overlap_bytes)

        def encode_chunk_rows(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
            chunk = expr(
                "struct(data, place > 0 AS has_head, place < last AS has_tail) AS chunk"
            )
            rows = chunks.select(*DOCUMENT_KEY, *passthrough_cols, chunk)
            return derive(
                rows, "chunk", encode_chunks, "ids array<int>, in_step boolean"
            )

        single_chunk_docs = encode_chunk_rows(
            texts.filter("last = 0").withColumn("place", lit(0))
        )
        chunk_data = expr(
            f"substring(data, place * {chunk_bytes} + 1, {chunk_bytes + overlap_bytes})"
        )
        chunks = texts.filter("last > 0").withColumn(
            "place", expr("explode(sequence(0, last))")
        )
        distinct_chunks = chunks.groupBy(
            *DOCUMENT_KEY, "place", "last", chunk_data.alias("data")
        ).count()
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, count bigint, ids array<int>"
        codec = self._codec
        chunks_by_doc = encode_chunk_rows(distinct_chunks, "count", "place").groupBy(
            *DOCUMENT_KEY
        )
        reassembled = chunks_by_doc.applyInArrow(
            lambda doc_chunks: codec.stitch(doc_chunks), schema
        )
        multi_chunk_docs = reassembled.withColumn(
            "copy", expr("explode(sequence(1, count))")
        )
        return single_chunk_docs.select(*DOCUMENT_KEY, "ids").union(
            multi_chunk_docs.select(*DOCUMENT_KEY, "ids")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to concatenated raw bytes. Returns null if the list is null or has a null or unknown id."""
        codec = self._codec

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.array([], pa.binary()),
                    *map(codec.decode, split_oversized_batch(id_lists)),
                ]
            )

        return arrow_udf(decode_lists, "binary")(ids)


@cache
def _letters_unknown_to_tiktoken() -> str:
    """Return the letters, marks and numbers that are newer than tiktoken's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([code]): code for code in range(256)}
    unassigned_encoder = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(
        unassigned_encoder.encode_ordinary(
            regex.sub(r"[^\p{L}\p{M}\p{N}]+", "", all_chars)
        )
    ).decode()


class _PieceIdCache(dict):
    """Size-bounded cache mapping pre-tokens to packed token ids. BPE merges run on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merge = tiktoken.Encoding(
            "piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._chars = 0

    def __missing__(self, piece: str) -> bytes:
        if self._chars > _REMEMBERED_CHARS:
            self.clear()
            self._chars = 0
        self._chars += len(piece)
        packed_ids = self[piece] = array(
            "i", self._merge.encode_ordinary(piece)
        ).tobytes()
        return packed_ids


class _Codec:
    """Executor-side encoding and decoding."""

    def __init__(self, ranks: Broadcast, pattern: str, unknown_letters: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._unknown_letters = unknown_letters
        max_char = chr(sys.maxunicode)
        self._maybe_unknown = re.compile(
            f"[{min(unknown_letters, default=max_char)}-{max_char}]+"
        )

    @cached_property
    def _piece_ids(self) -> _PieceIdCache:
        return _PieceIdCache(self._ranks.value)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _as_unassigned(self) -> dict[int, str]:
        return dict.fromkeys(map(ord, self._unknown_letters), "\uffff")

    def pre_tokenise(self, text: str) -> list[str]:
        masked = self._maybe_unknown.sub(
            lambda match: match[0].translate(self._as_unassigned), text
        )
        pieces = self._pattern.findall(masked, concurrent=False)
        if masked == text:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def encode_chunks(self, chunks: pa.StructArray, overlap_bytes: int) -> list[tuple]:
        return list(
            zip(
                *(
                    self._encode_chunk(overlap_bytes, **chunk)
                    for chunk in chunks.to_pylist()
                ),
                strict=True,
            )
        )

    def stitch(self, chunks: pa.Table) -> pa.Table:
        ids = pa.array(
            [pc.list_flatten(chunks.sort_by("place")["ids"]).to_numpy()],
            pa.list_(pa.int32()),
        )
        if not pc.all(chunks["in_step"]).as_py():
            ids = pa.array(
                [self._encode(self.pre_tokenise(self.decode(ids)[0].as_py().decode()))],
                ids.type,
            )
        return (
            chunks.select([*DOCUMENT_KEY, "count"])
            .slice(0, 1)
            .append_column("ids", ids)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    def _encode(self, pieces: Iterable[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._piece_ids.__getitem__, pieces)), np.int32
        )

    def _encode_chunk(
        self, overlap_bytes: int, data: bytes, has_head: bool, has_tail: bool
    ) -> tuple[np.ndarray, bool]:
        """Return the token ids between the chunk's split points, and whether both align with its pre-token boundaries.

        A character truncated at a chunk edge lies outside the split points and is intact in the adjacent chunk.
        """
        text = data.decode(errors="ignore")
        pieces = self.pre_tokenise(text)
        if not (has_head or has_tail):
            return self._encode(pieces), True
        start, _, head_found = (
            self._seam(data[:overlap_bytes]) if has_head else (0, 0, True)
        )
        _, trailing_chars, tail_found = (
            self._seam(data[-overlap_bytes:]) if has_tail else (0, 0, True)
        )
        end = len(text) - trailing_chars
        boundaries = list(accumulate(map(len, pieces), initial=0))
        start_index = bisect_left(boundaries, start)
        end_index = bisect_left(boundaries, end)
        if (
            head_found
            and tail_found
            and (boundaries[start_index], boundaries[end_index]) == (start, end)
        ):
            return self._encode(pieces[start_index:end_index]), True
        return self._encode(self.pre_tokenise(text[start:end])), False

    def _seam(self, overlap: bytes) -> tuple[int, int, bool]:
        """Find the split point, which is the middle pre-token boundary of the overlap.

        Returns the character counts before and after it, and whether it is far enough from the chunk edges.
        """
        lengths = list(map(len, self.pre_tokenise(overlap.decode(errors="ignore"))))
        middle = len(lengths) // 2
        return (
            sum(lengths[:middle]),
            sum(lengths[middle:]),
            len(lengths) >= _MIN_PIECES_IN_OVERLAP,
        )
