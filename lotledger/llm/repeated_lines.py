"""Incremental deduplication of lines repeated across many documents, for a corpus that arrives in batches.

The hashes of all lines seen so far are stored in sorted runs, as in a log-structured merge (LSM) tree. Each batch is
sort-merge anti-joined against the runs, and its unseen hashes become a level 0 run. When a level is full, its runs are
compacted into one run on the next level. All runs share the same bucketing and sort order, so they are never shuffled,
and each hash is rewritten only a logarithmic number of times. Hashes removed by the anti join are repeats. Counts are
maintained only for repeats, which are rare.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from lotledger.llm.batches import derive
from lotledger.llm.documents import DOCUMENT_KEY, select_keyed_text, join_decisions
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.operators.sizing import broadcast_if_small, estimate_bucket_count
from lotledger.session import sql_settings
from lotledger.sinks.layouts import WriteLayout
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.summaries import SummaryTable
from lotledger.sinks.warehouse import Run, Warehouse

# Use 128 bits, since 64-bit line hashes would collide at web crawl scale.
LINE_HASH = ["hash_high", "hash_low"]

_LINES_SCHEMA = "lines array<struct<line_no: int, hash_high: bigint, hash_low: bigint>>"
# Without this, Spark re-sorts the runs even though it knows they are sorted.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def _aggregate_repeats(repeats: DataFrame) -> DataFrame:
    return repeats.groupBy(*LINE_HASH).agg(
        F.sum("n_repeats").alias("n_repeats"), F.max("keeper").alias("keeper")
    )


_RUNS_TABLE = "runs"
_REPEATS_TABLE = SummaryTable("repeats", _aggregate_repeats)


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return each document's ``doc_id``, ``digest`` and ``lines`` (0-based line numbers and normalized line hashes).

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. Lines with
    fewer than ``min_length`` code points after normalization are omitted.
    """
    return derive(
        select_keyed_text(docs),
        "text",
        partial(_hash_lines, min_length=min_length),
        _LINES_SCHEMA,
    )


class LineRunStore:
    """Persists the line hashes of all ingested batches under ``path``, so that a later application can resume.

    Args:
        fan_in: the number of runs, at least 2, that triggers compaction of a level into the next.
        buckets: the number of bucket files per run. Fixed by the first batch, and by default estimated from its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("A level must hold at least two runs.")
        self._store = Warehouse(spark, path)
        self._fan_in = fan_in
        self._buckets = buckets

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Atomically ingest a batch of ``hash_lines`` output. Idempotent for a given ``batch_id``.

        Within a batch, rows that share a ``doc_id`` count as one document. A document must appear in only one batch.
        """
        store, run = self._store, Run(batch_id)
        layout = store.layout(_RUNS_TABLE) or WriteLayout(
            sort_by=LINE_HASH, buckets=self._buckets or estimate_bucket_count(lines)
        )
        if not store.is_done("add", run):
            with Scratch(store.spark) as scratch, store.change("add", run) as txn:
                by_hash = (
                    lines.select("doc_id", inline("lines"))
                    .drop("line_no")
                    .distinct()
                    .groupBy(*LINE_HASH)
                )
                batch_counts = scratch.keep(
                    by_hash.agg(
                        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
                    )
                )
                with sql_settings(store.spark, _SORTED_BUCKET_SCAN_CONF):
                    new_hashes = txn.append(
                        _RUNS_TABLE, self.unseen(batch_counts), layout
                    )
                    cross_batch_repeats = _anti_join(
                        batch_counts, [new_hashes], layout
                    ).withColumnRenamed("n_docs", "n_repeats")
                    in_batch_repeats = new_hashes.filter("n_docs > 1").selectExpr(
                        *LINE_HASH, "n_docs - 1 AS n_repeats", "keeper"
                    )
                    _REPEATS_TABLE.upsert(
                        cross_batch_repeats.unionByName(in_batch_repeats), store, txn
                    )
                txn.note("levels", [*self.levels(), 0])
        self._compact(layout)

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the rows whose ``LINE_HASH`` is not in any run. Only ``hashes`` is shuffled, and only once."""
        return (
            _anti_join(hashes, runs, self._store.layout(_RUNS_TABLE))
            if (runs := self._runs())
            else hashes
        )

    def repeated(self, min_documents: int = 5) -> DataFrame:
        """Return the lines that occur in at least ``max(min_documents, 2)`` documents.

        The columns are ``LINE_HASH``, ``n_docs`` and ``keeper``, the largest id of those documents. At least one batch
        must have been added.
        """
        frequent = _REPEATS_TABLE.read(self._store).filter(
            col("n_repeats") + 1 >= min_documents
        )
        renamed = frequent.toDF(*LINE_HASH, "n_repeats", "later_keeper")
        bucketed = renamed.repartition(
            self._store.layout(_RUNS_TABLE).buckets, *LINE_HASH
        )
        matched = union_all(
            bucketed.join(run.hint("merge"), LINE_HASH) for run in self._runs()
        )
        return matched.selectExpr(
            *LINE_HASH,
            "n_repeats + 1 AS n_docs",
            "greatest(keeper, later_keeper) AS keeper",
        )

    def levels(self) -> list[int]:
        """Return the level of each run, oldest first."""
        return self._store.last_note("levels") or []

    def _runs(self) -> list[DataFrame]:
        return [
            self._store.read(_RUNS_TABLE, [part])
            for part in self._store.parts(_RUNS_TABLE)
        ]

    def _compact(self, layout: WriteLayout) -> None:
        store = self._store
        for level in range(max(self.levels()) + 1):
            part_levels = dict(
                zip(store.parts(_RUNS_TABLE), self.levels(), strict=True)
            )
            if (
                len(
                    parts_to_merge := [
                        part for part in part_levels if part_levels[part] == level
                    ]
                )
                >= self._fan_in
            ):
                with store.change("compact", Run()) as txn:
                    txn.append(
                        _RUNS_TABLE,
                        store.read(_RUNS_TABLE, parts_to_merge),
                        layout,
                        instead_of=parts_to_merge,
                    )
                    txn.note(
                        "levels",
                        [
                            *(
                                other
                                for other in part_levels.values()
                                if other != level
                            ),
                            level + 1,
                        ],
                    )


def strip_lines(
    docs: DataFrame, lines: DataFrame, repeated: DataFrame, scratch: Scratch
) -> DataFrame:
    """Remove each repeated line from every document except its ``keeper``.

    ``lines`` is the output of ``hash_lines`` for ``docs``, and ``repeated`` comes from ``LineRunStore.repeated``.

    Returns one row per input row: the original ``n_lines``, ``n_dropped``, and a ``document`` struct of all input
    columns, with the remaining lines in ``text``. Text with no dropped lines is unchanged, even if null. Only line
    numbers are joined back to the documents; see ``join_decisions``.
    """
    repeated = scratch.keep(repeated)
    occurrences = lines.select(*DOCUMENT_KEY, inline("lines"))
    matched = join_null_safe(
        occurrences, broadcast_if_small(repeated, repeated), LINE_HASH, "inner"
    )
    lines_to_drop = (
        matched.filter("NOT doc_id <=> keeper")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )
    # The outer lambda only binds the lines to a name, so that the text is split once.
    stripped_text = expr(
        r"""transform(array(split(coalesce(document.text, ''), '\n')), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place]), '\n'))[0]"""
    )
    stripped_doc = when(isnull("dropped"), col("document")).otherwise(
        col("document").withField("text", stripped_text)
    )
    return join_decisions(docs, scratch.keep(lines_to_drop), "left").select(
        stripped_doc.alias("document"),
        expr(
            r"1L + nvl(octet_length(document.text) - octet_length(replace(document.text, '\n')), 0) AS n_lines"
        ),
        expr("bigint(nvl(array_size(dropped), 0)) AS n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    scratch: Scratch,
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 5,
) -> DataFrame:
    """Ingest a corpus into a new ``LineRunStore`` in batches, then apply ``strip_lines`` using the combined counts.

    A normalized line of at least ``min_length`` code points that occurs in at least ``min_documents`` documents is
    removed from all but the document with the largest id. The result does not depend on ``batches``.

    Null or empty text counts as one empty line, and long text is not truncated. Rows that share an id count as one
    document but are stripped independently; a null id sorts first. Other columns may have any name. Empty input
    produces empty output.
    """
    batch_col = pmod(xxhash64("doc_id"), lit(batches))
    lines = scratch.keep(
        hash_lines(docs, min_length).withColumn("batch", batch_col), "batch"
    )
    store = LineRunStore(
        scratch.spark,
        f"{scratch.folder}/{Run().id}",
        buckets=estimate_bucket_count(lines),
    )
    for batch_id in range(batches):
        store.add(lines.filter(col("batch") == batch_id), str(batch_id))
    with sql_settings(scratch.spark, _SORTED_BUCKET_SCAN_CONF):
        return strip_lines(docs, lines, store.repeated(min_documents), scratch)


def _anti_join(
    hashes: DataFrame, runs: list[DataFrame], layout: WriteLayout
) -> DataFrame:
    remaining = hashes.repartition(layout.buckets, *LINE_HASH)
    for run in runs:
        remaining = remaining.join(run.hint("merge"), LINE_HASH, "left_anti")
    return remaining


def _hash_lines(texts: pa.Array, min_length: int) -> list[pa.Array]:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    offsets = lines.offsets.to_numpy()
    indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalized.take(indices).cast(pa.large_binary()).to_pylist(),
        )
    )
    filtered_offsets = np.searchsorted(indices, offsets)
    line_numbers = (
        indices - np.repeat(offsets[:-1], np.diff(filtered_offsets))
    ).astype(np.int32)
    hash_halves = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    line_structs = pa.StructArray.from_arrays(
        [line_numbers, *hash_halves], ["line_no", *LINE_HASH]
    )
    return [pa.ListArray.from_arrays(filtered_offsets.astype(np.int32), line_structs)]
