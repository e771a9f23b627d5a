"""Filter crawled URLs against blocklists and allowlists as of each page's fetch time.

Domain ownership changes. Applying today's list to an old crawl would drop pages that were harmless when fetched, and
keep harmful pages from sites that have since been cleaned up and delisted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    sequence,
    size,
    struct,
    trunc,
    when,
)

from lotledger.llm import urls
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import broadcast_if_small
from lotledger.sinks.scratch import Scratch

# In ascending priority, used to break ties between otherwise equal entries.
ACTIONS = ("remove", "allow", "block")

# Patterns with more rules than this are bucketed by time. This affects performance only, never the verdict.
BUSY_PATTERN_RULES = 64


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into validity intervals for each rule.

    An entry has a ``list_name``, a ``pattern``, an ``action`` from ``ACTIONS``, a ``listed_at`` time and an optional
    ``expires_at``. A pattern is a domain, which also matches its subdomains, optionally followed by leading path
    segments. A pattern with a query matches only that exact path, and the query must equal the URL's full query or one
    of its parameters. An entry is valid until it expires or is superseded by a later entry for the same list and
    pattern. Entries without a host, a time or a known action are ignored; a null ``list_name`` is its own list.

    Returns ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and an exclusive ``valid_to`` that is
    null for open-ended intervals. Repeating a rule extends its interval, so daily snapshots of a list add no rows.

    Each pattern's history is partitioned by month and sorted in separate tasks. Only the first and last interval of
    each month are then merged across months.
    """
    no_expiry = lit(None).cast(entries.schema["listed_at"].dataType)
    valid_entries = (
        _with_url_parts(entries, "pattern")
        .select(
            "list_name",
            when(
                size("labels") > 0,
                _pattern("labels", "segments", "array_join(parameters, '&')"),
            ).alias("pattern"),
            "listed_at",
            array_position(lit(list(ACTIONS)), lower("action")).alias("strength"),
            (col("expires_at") if "expires_at" in entries.columns else no_expiry).alias(
                "expires_at"
            ),
        )
        .filter("pattern IS NOT NULL AND listed_at IS NOT NULL AND strength > 0")
    )
    top_priority_entry = F.max(
        struct("strength", isnull("expires_at").alias("lasts"), "expires_at")
    ).alias("entry")
    changes = valid_entries.groupBy(
        "list_name", "pattern", col("listed_at").alias("valid_from")
    ).agg(top_priority_entry)

    action = element_at(lit(list(ACTIONS)), col("entry.strength").cast("int"))
    is_already_expired = expr("entry.expires_at <= valid_from").eqNullSafe(True)
    intervals = changes.withColumns(
        {
            "action": when(is_already_expired, "remove").otherwise(action),
            "valid_to": when(~is_already_expired, col("entry.expires_at")),
            "month": trunc("valid_from", "month"),
        }
    )
    monthly = _merge_intervals(intervals, "list_name", "pattern", "month").withColumn(
        "month", expr("if(is_outer, NULL, month)")
    )
    return (
        _merge_intervals(monthly, "list_name", "pattern", "month")
        .filter("action <> 'remove'")
        .drop("month", "is_outer")
    )


def apply_url_rules(
    captures: DataFrame, intervals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Classify each capture (``page_id``, ``url``, ``fetched_at``) using the rules in effect at its fetch time.

    ``intervals`` is the output of ``build_validity_intervals``. The most specific rule applies, ranked by number of
    labels, then segments, then parameters. Ties go to block rules, then to the most recent rule. Returns one row per
    input row, with the applied rule's columns and a ``verdict``: ``blocked``, ``allowed``, ``unlisted``, ``no_host``
    (missing URL or host) or ``undated`` (missing time). Both sides are normalized with ``urls`` before comparison.
    Scheme, user, port and fragment are ignored, as are other columns. URLs may be of any length. With no rules, every
    capture with a host and a time is unlisted.

    The as-of join is an equi-join on each URL's candidate patterns, up to the maximum depth of any rule. Small rule
    tables are broadcast; otherwise adaptive query execution handles skewed hosts. For patterns with many rules, a time
    bucket is added to the join key, so each capture is compared with about sqrt(n) of the pattern's n rules.
    """
    part_counts = {
        f"n_{part}": size(part) for part in ("labels", "segments", "parameters")
    }
    rules = scratch.keep(
        _with_url_parts(intervals, "pattern")
        .withColumns(part_counts)
        .select(*intervals.columns, *part_counts)
    )
    max_labels, max_segments, max_parameters = rules.agg(
        *map(F.max, part_counts)
    ).first()

    parsed = _with_url_parts(captures.select("page_id", "url", "fetched_at"), "url")
    queries_sql = "array_union(array('', array_join(parameters, '&')), parameters)"
    exploded = (
        parsed.filter("size(labels) > 0 AND fetched_at IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(labels), {max_labels or 1}))) AS up",
            f"explode(sequence(0, least(size(segments), {max_segments or 0}))) AS down",
        )
        .selectExpr(
            "*",
            f"explode(if({bool(max_parameters)} AND down = size(segments), {queries_sql}, array(''))) AS query",
        )
    )
    candidate_pattern = _pattern(
        "slice(labels, -up, up)", "slice(segments, 1, down)", "query"
    ).alias("covering")
    active_rules = _join_rules_as_of(
        exploded.select("url", "fetched_at", candidate_pattern), rules, scratch
    )
    precedence = struct(
        *part_counts, "action", "valid_from", "list_name", "pattern", "valid_to"
    )
    best_matches = active_rules.groupBy("url", "fetched_at").agg(
        F.max(precedence).alias("rule")
    )

    verdict = (
        when(isnull("url") | (size("labels") == 0), "no_host")
        .when(isnull("fetched_at"), "undated")
        .when(col("rule.action") == "block", "blocked")
        .when(col("rule.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    rule_cols = (
        f"rule.{name}" for name in ("list_name", "pattern", "valid_from", "valid_to")
    )
    joined = join_null_safe(parsed, best_matches, ["url", "fetched_at"])
    return joined.select(
        "page_id", "url", "fetched_at", verdict.alias("verdict"), *rule_cols
    )


def _merge_intervals(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    """Truncate each interval at the start of the next one, then merge contiguous intervals with the same action.

    Each window partition is processed separately, and ``is_outer`` flags its first and last interval.
    """
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    next_start = lead("valid_from").over(window)
    truncated = intervals.withColumns(
        {
            "valid_to": least(next_start, "valid_to"),
            "is_outer": next_start.isNull() | lag("valid_from").over(window).isNull(),
        }
    )
    previous = lag(struct("action", col("valid_to").alias("valid_from"))).over(window)
    flagged = truncated.withColumn(
        "is_new", ~previous.eqNullSafe(struct("action", "valid_from"))
    )
    contiguous_groups = flagged.withColumn(
        "spell", count_if("is_new").over(window)
    ).groupBy(*partition_cols, "action", "spell")
    return contiguous_groups.agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        bool_or("is_outer").alias("is_outer"),
    ).drop("spell")


def _join_rules_as_of(
    lookups: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each lookup (``covering``, ``fetched_at``) to the materialized rules valid for that pattern and time."""
    join_condition = expr(
        "covering = pattern AND valid_from <= fetched_at AND coalesce(fetched_at < valid_to, true)"
    )
    hot_patterns = scratch.keep(
        rules.groupBy("pattern").count().filter(col("count") > BUSY_PATTERN_RULES)
    )
    if hot_patterns.isEmpty():
        return lookups.join(broadcast_if_small(rules, rules), join_condition)
    # Sampling boundaries from the rules' start times keeps buckets balanced even when changes cluster in time.
    sampled_rules = join_null_safe(rules, hot_patterns, "pattern", "inner").filter(
        "pmod(xxhash64(valid_from), ceil(sqrt(count))) = 0"
    )
    boundaries = scratch.keep(
        sampled_rules.groupBy("pattern").agg(collect_set("valid_from").alias("cuts"))
    )
    boundaries = broadcast_if_small(boundaries, boundaries)

    def time_bucket(time_col: str) -> Column:
        return expr(
            f"coalesce(array_size(filter(cuts, cut -> coalesce(cut <= {time_col}, true))), 0)"
        )

    rule_buckets = explode(sequence(time_bucket("valid_from"), time_bucket("valid_to")))
    bucketed_rules = scratch.keep(
        join_null_safe(rules, boundaries, "pattern")
        .withColumn("rule_slice", rule_buckets)
        .drop("cuts")
    )
    bucketed_lookups = join_null_safe(
        lookups, boundaries.toDF("covering", "cuts"), "covering"
    ).withColumn("slice", time_bucket("fetched_at"))
    return bucketed_lookups.drop("cuts").join(
        broadcast_if_small(bucketed_rules, bucketed_rules),
        join_condition & expr("slice = rule_slice"),
    )


def _with_url_parts(rows: DataFrame, url: str) -> DataFrame:
    """Add ``labels``, ``segments`` and ``parameters`` columns parsed from a column of URLs or patterns."""
    return rows.withColumns(
        {
            parser.__name__: parser(col(url))
            for parser in (urls.labels, urls.segments, urls.parameters)
        }
    )


def _pattern(labels: str, segments: str, query: str) -> Column:
    return expr(
        f"concat_ws('?', concat_ws('/', array_join({labels}, '.'), {segments}), nullif({query}, ''))"
    )
