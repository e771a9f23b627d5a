import random
from collections import Counter
from datetime import datetime, timedelta
from urllib.parse import urlsplit

import pytest

from lotledger.llm import url_filters
from lotledger.llm.url_filters import ACTIONS, apply_url_rules, build_validity_intervals
from lotledger.operators import sizing
from tests.llm.corpus import collect_by_id, with_clashing_columns


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def make_intervals_df(spark, entries):
    rows = [
        (name, pattern, action, day(start), day(end))
        for name, pattern, action, start, end in entries
    ]
    schema = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
    return build_validity_intervals(spark.createDataFrame(rows, schema))


def make_captures_df(spark, rows):
    timestamped_rows = [
        (page_id, url, day(fetch_day)) for page_id, url, fetch_day in rows
    ]
    return with_clashing_columns(
        spark.createDataFrame(
            timestamped_rows, "page_id bigint, url string, fetched_at timestamp_ntz"
        )
    )


def compute_expected_verdict(url, fetch_day, entries):
    """Return the expected verdict by replaying list entries in order up to the capture time."""
    state, parsed_url = {}, urlsplit(url)
    for name, pattern, action, start, end in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 999)
    ):
        if start <= fetch_day:
            state[name, pattern] = action if fetch_day < (end or 999) else "remove"
    matching_rules = [
        (host.count("."), pattern.count("/"), action)
        for (_, pattern), action in state.items()
        if action != "remove"
        and f".{parsed_url.hostname}".endswith(
            f".{(host := pattern.partition('/')[0])}"
        )
        if f"{host}{parsed_url.path}/".startswith(f"{pattern}/")
    ]
    return f"{max(matching_rules)[2]}ed" if matching_rules else "unlisted"


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 20])
def test_verdicts_match_sequential_replay(spark, scratch, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(8)

    def generate_url():
        return "".join(
            map(
                rng.choice,
                [
                    ["", "www.", "a.www."],
                    ["x.test", "ax.test"],
                    ["", "/p", "/p/q", "/pq"],
                ],
            )
        )

    def generate_expiry():
        return rng.choice([None, rng.randrange(1, 25)])

    entries = [
        (
            rng.choice("AB"),
            generate_url(),
            rng.choice(ACTIONS),
            rng.randrange(20),
            generate_expiry(),
        )
        for _ in range(120)
    ]
    rows = [
        (page_id, f"https://{generate_url()}", rng.randrange(-1, 25))
        for page_id in range(1500)
    ]
    results = collect_by_id(
        apply_url_rules(
            make_captures_df(spark, rows), make_intervals_df(spark, entries), scratch
        )
    )
    assert [results[page_id].verdict for page_id, _, _ in rows] == [
        compute_expected_verdict(*row[1:], entries) for row in rows
    ]


@pytest.mark.parametrize("busy_rules", [0, 64])
def test_time_bucketed_hot_patterns_match_sequential_replay(
    spark, scratch, monkeypatch, busy_rules
):
    monkeypatch.setattr(url_filters, "BUSY_PATTERN_RULES", busy_rules)
    rng = random.Random(3)
    entries = [("C", "x.test", "allow", 450, None), ("A", "y.test", "block", 31, 400)]
    for start in (rng.randrange(1, 900) for _ in range(700)):
        pattern = rng.choice(["x.test"] * 9 + ["x.test/p"])
        end = rng.choice([None, start + rng.randrange(70)])
        entries.append((rng.choice("AB"), pattern, rng.choice(ACTIONS), start, end))
    urls = ("https://x.test", "https://x.test/p", "https://y.test")
    rows = [
        (3 * fetch_day + i, url, fetch_day)
        for fetch_day in range(980)
        for i, url in enumerate(urls)
    ]
    results = collect_by_id(
        apply_url_rules(
            make_captures_df(spark, rows), make_intervals_df(spark, entries), scratch
        )
    )
    assert [results[page_id].verdict for page_id, _, _ in rows] == [
        compute_expected_verdict(*row[1:], entries) for row in rows
    ]


def test_intervals_merge_across_month_boundaries(spark):
    entries = [("A", "x.test", "block", start, start + 2) for start in range(200)]
    entries += [("A", "x.test", "allow", 200, None), ("A", "x.test", "block", 500, 499)]
    assert sorted(row[2:] for row in make_intervals_df(spark, entries).collect()) == [
        ("allow", day(200), day(500)),
        ("block", day(0), day(200)),
    ]


def test_merges_repeated_rules_and_drops_invalid_entries(spark):
    entries = [("A", "X.test.", "block", start, start + 1) for start in (1, 2, 2, 3, 6)]
    entries += [
        (None, "http://y.test/p/", "ALLOW", 1, None),
        (None, "y.test/p", "remove", 1, None),
    ]
    entries += [
        ("A", None, "block", 1, None),
        ("A", "", "block", 1, None),
        ("A", "z.test", "block", None, None),
    ]
    entries += [
        ("A", "z.test", None, 1, None),
        ("A", "z.test", "ponder", 1, None),
        ("A", "z.test", "block", 2, 2),
    ]
    assert set(make_intervals_df(spark, entries).collect()) == {
        ("A", "x.test", "block", day(1), day(4)),
        ("A", "x.test", "block", day(6), day(7)),
        (None, "y.test/p", "allow", day(1), None),
    }


def test_handles_edge_case_captures(spark, scratch):
    long_url = f"https://{'a.' * 9999}x.test{'/p' * 9999}"
    blocked_urls = [
        "HTTP://me:pw@WWW.X.TEST.:8080/a?b#c",
        "x.test",
        "//x.test?q",
        long_url,
    ]
    rows = [(1, url, 1) for url in blocked_urls * 2] + [
        (None, "https://y.test/?to=me@x.test", 1),
        (2, "http://[::1]/", 1),
    ]
    rows += [(3, None, 1), (3, "", 1), (3, "/relative", None), (4, "x.test", None)]
    verdicts_df = apply_url_rules(
        make_captures_df(spark, rows),
        make_intervals_df(spark, [("A", "x.test", "block", 1, None)]),
        scratch,
    )
    assert Counter((row.page_id, row.verdict) for row in verdicts_df.collect()) == {
        (1, "blocked"): 8,
        (None, "unlisted"): 1,
        (2, "unlisted"): 1,
        (3, "no_host"): 3,
        (4, "undated"): 1,
    }


def test_rules_match_equivalent_urls_without_false_positives(spark, scratch):
    patterns = [
        "blog.test/?p=7",
        "shop.test/i?b=2&a=1",
        "x.test/bad",
        "bücher.test",
        "xn--mnchen-3ya.test/%c3%a9",
    ]
    blocked_urls = [
        "blog.test?p=7",
        "www.blog.test/?utm=1&p=%37#top",
        "shop.test/i/?a=1&b=2",
        "x.test/%62ad",
        "x.test/ok/../bad",
        "x.test/./../a/%2E%2e/bad/x?y",
        "%78.test/bad",
        "xn--bcher-kva.test",
        "www.BÜCHER。test/",
        "münchen.test/é/%z",
    ]
    unlisted_urls = [
        "blog.test/about",
        "blog.test/about?p=7",
        "blog.test/?p=77",
        "shop.test/i?a=1",
        "x.test/bad/../ok",
        "x.test/%2562ad",
        "x.test/a%2F..%2Fbad",
        "x.test/Bad",
        "bucher.test",
        f"{'ü' * 99}.test",
        "%zz.test",
    ]
    intervals_df = make_intervals_df(
        spark, [("A", pattern, "block", 1, None) for pattern in patterns]
    )
    captures_df = make_captures_df(
        spark, [(1, f"https://{url}", 2) for url in (*blocked_urls, *unlisted_urls)]
    )
    verdicts = {
        row.url[8:]: row.verdict
        for row in apply_url_rules(captures_df, intervals_df, scratch).collect()
    }
    assert verdicts == dict.fromkeys(blocked_urls, "blocked") | dict.fromkeys(
        unlisted_urls, "unlisted"
    )


def test_empty_tables(spark, scratch):
    empty_intervals_df = make_intervals_df(spark, [])
    assert (
        apply_url_rules(
            make_captures_df(spark, [(1, "x.test", 1)]), empty_intervals_df, scratch
        )
        .first()
        .verdict
        == "unlisted"
    )
    assert (
        apply_url_rules(
            make_captures_df(spark, []), empty_intervals_df, scratch
        ).count()
        == 0
    )
