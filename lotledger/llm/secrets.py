"""Detect credentials and distinguish leaks from examples by the number of distinct owners.

An example key from documentation appears under many owners, while a real key stays with one owner no matter how often
it is repeated. Candidate values are only stored and shuffled as hashes.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from lotledger.llm.batches import derive
from lotledger.llm.documents import text_digest, sanitized_text, join_decisions
from lotledger.operators.joins import join_null_safe
from lotledger.sinks.scratch import Scratch

REDACTED = "[REDACTED]"
VERDICTS = ("live", "weak", "example")


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one type of secret.

    Attributes:
        pattern: regex that is valid in both Python and RE2. Its capture group is the secret value.
        min_length: minimum length of the value; shorter matches are skipped.
        reported: the verdicts for which a match is reported.
        with_name: whether the match span includes the preceding name that identifies the value as a secret.
    """

    name: str
    pattern: str
    min_length: int = 0
    reported: tuple[str, ...] = ("live", "weak")
    with_name: bool = False

    @property
    def certain(self) -> bool:
        """Whether matches are reported regardless of verdict."""
        return self.reported == VERDICTS


# In order: assignments to sensitive names, access key IDs, hex strings, publicly documented token prefixes,
# passwords in URLs, authorization headers, PEM key bodies, and any long string mixing letters and digits.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        reported=VERDICTS,
        with_name=True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})", reported=VERDICTS),
    SecretRule("hex", r"([0-9a-f]{24,})", reported=VERDICTS),
    SecretRule(
        "prefixed",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
    ),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]+)@", 6),
    SecretRule("bearer", r"\bBearer +([A-Za-z0-9+/_.=~-]{16,})"),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]{30,})-----END",
    ),
    SecretRule(
        "random",
        r"\b([A-Za-z]*[0-9][A-Za-z0-9+/_-]{19,}|[A-Za-z]{12,}[0-9][A-Za-z0-9+/_-]*)",
        32,
        ("live",),
    ),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|password|your|xxxx|12345|abcdef"
)
# These words can occur by chance in long random values, so they must cover this fraction of a value to flag it.
_PLACEHOLDER_RATIO_THRESHOLD = 0.25
_MIN_LIVE_BITS = 28
_MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATES_SCHEMA = (
    "candidates array<struct<"
    "match_start: int, start: int, kind_no: int, end: int, secret_hash: binary, looks_live: boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    scratch: Scratch,
    owner: str = "owner",
    repository: str = "repository",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Scan each document for secrets and return its ``doc_id``, ``digest``, ``secrets`` and ``matches``.

    Both arrays are sorted by start offset, then by ``SECRET_RULES`` order. Each secret has a ``kind``, a ``start`` and
    exclusive ``end`` in code points, ``n_owners`` and ``n_repositories`` counts for its value across all of ``docs``,
    and a ``verdict``:

    * ``example`` if it appears under at least ``example_owners`` owners and ``example_repositories`` repositories;
    * otherwise ``live`` if it has high entropy and is not largely made of placeholder words;
    * otherwise ``weak``.

    ``matches`` holds the ``kind``, ``start`` and ``end`` of the same findings for display. For an assignment, the
    match spans the name and the value, while the secret spans only the value.

    A match in a known format, such as a private key, is omitted only if it is classified as an example.

    Null counts as a distinct owner, or as a distinct repository of an owner. Duplicate rows do not affect the counts.
    Null texts and texts without secrets get empty arrays. Returns one row per input row regardless of text length;
    other columns are ignored.
    """
    ownership_cols = (col(owner).alias("owner"), col(repository).alias("repository"))
    texts = docs.select("doc_id", text_digest(), *ownership_cols, sanitized_text())
    scanned = scratch.keep(derive(texts, "text", _scan, _CANDIDATES_SCHEMA))
    candidate_docs = scanned.filter("size(candidates) > 0")
    candidates = candidate_docs.select(
        "digest", "owner", "repository", inline("candidates")
    )

    repo_counts = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
    )
    secret_counts = repo_counts.groupBy("secret_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    classified = join_null_safe(
        candidates.drop("owner", "repository").distinct(), secret_counts, "secret_hash"
    ).withColumns(
        {
            "kind": lit([rule.name for rule in SECRET_RULES])[col("kind_no")],
            "verdict": when(is_example, "example")
            .when(col("looks_live"), "live")
            .otherwise("weak"),
        }
    )
    is_reported = array_contains(
        lit([list(rule.reported) for rule in SECRET_RULES])[col("kind_no")],
        col("verdict"),
    )
    secret = struct(
        "kind", "start", "end", "n_owners", "n_repositories", "verdict"
    ).alias("secret")
    match = struct("kind", col("match_start").alias("start"), "end").alias("match")
    findings = (
        classified.filter(is_reported)
        .groupBy("digest")
        .agg(
            sort_array(collect_list(struct("start", "kind_no", secret)))[
                "secret"
            ].alias("secrets"),
            sort_array(collect_list(struct("match_start", "kind_no", match)))[
                "match"
            ].alias("matches"),
        )
    )

    clean_docs = scanned.filter("size(candidates) = 0").select("doc_id", "digest")
    all_docs = join_null_safe(
        candidate_docs.select("doc_id", "digest"), findings, "digest"
    ).unionByName(clean_docs, True)
    return all_docs.withColumns(
        {name: coalesce(name, array()) for name in ("secrets", "matches")}
    )


def redact_secrets(docs: DataFrame, findings: DataFrame, scratch: Scratch) -> DataFrame:
    """Redact the non-example secrets found by ``scan_secrets``, preserving all rows and columns of ``docs``.

    Overlapping secrets are merged into one ``REDACTED`` marker. If present, ``n_chars`` is recomputed for redacted
    rows. All other rows are unchanged, including those with null text.
    """
    spans = expr(
        "transform(filter(secrets, s -> s.verdict <> 'example'), s -> array(s.start, s.end))"
    )
    leaks = scratch.keep(
        findings.select("digest", spans.alias("spans"))
        .filter("size(spans) > 0")
        .distinct()
    )
    has_leak = col("spans").isNotNull()
    redact_udf = arrow_udf(_redact_spans, "string")
    joined = join_decisions(docs, leaks, "left").withColumn(
        "redacted",
        redact_udf(when(has_leak, make_valid_utf8("document.text")), "spans"),
    )
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return joined.select(
        when(has_leak, redacted_doc).otherwise(col("document")).alias("document")
    ).select("document.*")


def _scan(texts: pa.Array) -> list[list]:
    """Find candidates in a batch, prefiltering with RE2 so only the few matching texts are searched for offsets."""
    rules_by_row: list[list[int]] = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate(SECRET_RULES):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            rules_by_row[row].append(rule_index)
    return [
        [
            list(_find_candidates(texts[row].as_py(), indices)) if indices else []
            for row, indices in enumerate(rules_by_row)
        ]
    ]


def _find_candidates(text: str, rule_indices: Iterable[int]) -> Iterator[tuple]:
    """Yield candidate secrets, skipping matches fully covered by earlier rules unless the rule is ``certain``."""
    covered = bytearray(len(text))
    for rule_index in rule_indices:
        rule = SECRET_RULES[rule_index]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= rule.min_length and (
                rule.certain or 0 in covered[start:end]
            ):
                covered[start:end] = b"\1" * len(value)
                match_start = match.start() if rule.with_name else start
                yield match_start, start, rule_index, end, hashlib.sha256(
                    value.encode()
                ).digest(), _looks_live(value)


def _looks_live(value: str) -> bool:
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_high_entropy = entropy_bits >= max(
        _MIN_LIVE_BITS, _MIN_BITS_PER_CHARACTER * len(value)
    )
    is_placeholder = sum(
        map(len, _PLACEHOLDER_PATTERN.findall(value))
    ) >= _PLACEHOLDER_RATIO_THRESHOLD * len(value)
    return is_high_entropy and not value.isdigit() and not is_placeholder


def _redact_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def redact(text: str, spans: list[list[int]]) -> str:
        unredacted_parts, position = [], 0
        for start, end in spans:
            if start >= position:
                unredacted_parts.append(text[position:start])
            position = max(position, end)
        return REDACTED.join([*unredacted_parts, text[position:]])

    rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
    return pa.array(
        [spans and redact(text, spans) for text, spans in rows], pa.string()
    )
