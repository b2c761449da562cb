from collections import Counter
from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from landfall.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.helpers import START, make_df, rows
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_row_counts

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def timestamp_at_day(day):
    return None if day is None else START + timedelta(days=day)


def make_entries(spark, entries):
    return make_df(
        spark,
        [
            (*entry[:3], timestamp_at_day(entry[3]), timestamp_at_day(entry[4]))
            for entry in entries
        ],
        ENTRY_SCHEMA,
    )


def make_captures(spark, captures):
    captures_df = make_df(
        spark,
        [(url, timestamp_at_day(day)) for url, day in captures],
        "url string, fetched_at timestamp",
    )
    return captures_df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "blocked"]}
    )


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        ("a", "Bad.example", "block", 1, None),
        ("a", "bad.example.", "block", 1, 2),
        ("a", "bad.example", "remove", 3, None),
        ("a", "bad.example", "block", 3, None),
        ("a", "http://bad.example/", "BLOCK", 5, 7),
        ("a", "bad.example", "allow", 9, None),
        ("a", "bad.example", "ponder", 10, None),
        ("a", "bad.example", None, 10, None),
        ("a", "bad.example", "remove", None, None),
        ("a", None, "block", 1, None),
        (None, "bad.example/x//y/", "block", 2, None),
    ]
    intervals_df = build_validity_intervals(make_entries(spark, entries)).drop(
        "n_labels", "n_segments"
    )
    assert rows(intervals_df) == [
        ("bad.example", "a", "allow", timestamp_at_day(9), None),
        ("bad.example", "a", "block", timestamp_at_day(1), timestamp_at_day(3)),
        ("bad.example", "a", "block", timestamp_at_day(5), timestamp_at_day(7)),
        ("bad.example/x/y", None, "block", timestamp_at_day(2), None),
    ]


def test_flags_captures_with_edge_case_urls_and_timestamps(spark):
    entries = [
        ("a", "bad.example", "block", 10, 20),
        (None, "bad.example/help", "allow", 12, None),
        ("a", "[::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.example", 9, False),
        ("http://bad.example", 10, True),
        ("http://bad.example", 10, True),
        ("http://bad.example", 20, False),
        ("http://bad.example", None, False),
        (" HTTPS://me@WWW.Bad.Example.:8080/a?b#c", 15, True),
        ("http://notbad.example/bad.example?x=@bad.example", 15, False),
        ("http://bad.example@good.example/", 15, False),
        ("bad.example/help/me", 11, True),
        ("bad.example/help/me", 12, False),
        ("bad.example/helpless", 12, True),
        ("//" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 15, True),
        ("http://[::1]:80/", 1, True),
        ("", 15, False),
        ("///?", 15, False),
        (None, 15, False),
    ]
    flagged_df = flag_blocked_captures(
        make_captures(spark, [case[:2] for case in cases]), make_entries(spark, entries)
    )
    expected = Counter(
        (url, timestamp_at_day(day), blocked, "mine") for url, day, blocked in cases
    )
    assert (
        collect_row_counts(flagged_df, "url", "fetched_at", "blocked", "ruling")
        == expected
    )


def test_skewed_host_with_long_rule_history_matches_sequential_replay(
    spark, many_partitions
):
    rng = Random(0)
    patterns = ["x.example"] * 4 + [
        "a.x.example",
        "x.example/p",
        "a.x.example/p/q",
        "y.example",
    ]
    entries = [
        (rng.choice("ab"), rng.choice(patterns), rng.choice(ACTIONS), day, day + 9)
        for day in rng.choices(range(300), k=400)
    ]
    captures = [
        (f"https://{rng.choice(patterns)}/{n}", rng.randrange(320)) for n in range(900)
    ]

    def is_blocked(url, fetch_day):
        host, _, path = url.removeprefix("https://").partition("/")
        latest_entries = {}
        for entry in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            domain, _, prefix = entry[1].partition("/")
            if (
                entry[3] <= fetch_day
                and host.endswith(domain)
                and path.startswith(prefix)
            ):
                latest_entries[entry[:2]] = entry
        active_rules = [
            (pattern.count(".") + pattern.count("/"), action == "allow")
            for _, pattern, action, _, expiry_day in latest_entries.values()
            if action != "remove" and fetch_day < expiry_day
        ]
        return bool(active_rules) and not max(active_rules)[1]

    flagged_df = flag_blocked_captures(
        make_captures(spark, captures), make_entries(spark, entries)
    )
    assert collect_row_counts(flagged_df, "url", "blocked") == Counter(
        (capture[0], is_blocked(*capture)) for capture in captures
    )


def test_handles_empty_captures_or_entries(spark):
    entries_df = make_entries(spark, [("a", "bad.example", "block", 0, None)]).drop(
        "expires_at"
    )
    assert flag_blocked_captures(make_captures(spark, []), entries_df).count() == 0
    unmatched_df = flag_blocked_captures(
        make_captures(spark, [("bad.example", 1)]), make_entries(spark, [])
    )
    assert collect_row_counts(unmatched_df, "blocked", "matched_list") == {
        (False, None): 1
    }
