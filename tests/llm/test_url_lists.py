"""Tests for point-in-time URL list lookups against a replay of the change log for each capture."""

import random
from datetime import datetime, timedelta

from pagesift.llm.url_lists import apply_url_lists, build_validity_intervals
from tests.comparison import assert_rows
from tests.llm.made_up import runs_python, table

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
CHANGES_SCHEMA = "list_name string, pattern string, verdict string, action string, changed_at timestamp_ntz"


def hour(n: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(hours=n)


def replay_list_changes(
    host: str, path: str, fetched_at: datetime, changes: list[tuple]
) -> tuple:
    active_since = {}
    for list_name, pattern, verdict, action, changed_at in sorted(
        changes, key=lambda change: (change[4], change[3])
    ):
        domain, *segments = pattern.split("/")
        if (
            changed_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and path.split("/")[1 : len(segments) + 1] == segments
        ):
            active_since[
                -len(domain),
                -len(segments),
                verdict != "block",
                list_name,
                verdict,
                pattern,
            ] = (
                action == "add" and changed_at
            )
    best_match = min(
        (entry for entry, since in active_since.items() if since), default=None
    )
    return (
        (
            best_match[4],
            best_match[3],
            best_match[5],
            active_since[best_match],
            best_match[2],
        )
        if best_match
        else ("unlisted", *[None] * 3, True)
    )


def test_matches_change_log_replay(either_spark):
    rng = random.Random(5)
    hosts = ["a.test", "b.a.test", "c.b.a.test", "ba.test", *["hot.test"] * 3]
    paths = ["", "/x", "/x/y", "/xy"]
    changes = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["block", "allow"]),
            rng.choice(["add", "remove", "remove"]),
            hour(rng.randrange(0, 600, 6)),
        )
        for _ in range(400)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), hour(rng.randrange(-30, 900, 3)))
        for _ in range(600)
    ]
    captures = [
        (f"https://{host}{path}?q=/x", fetched_at) for host, path, fetched_at in fetches
    ]
    result = apply_url_lists(
        table(either_spark, captures, CAPTURES_SCHEMA),
        table(either_spark, changes * 2, CHANGES_SCHEMA),
    )
    assert_rows(
        result,
        [
            (*row, *replay_list_changes(*fetch, changes))
            for row, fetch in zip(captures, fetches, strict=True)
        ],
    )
    assert not runs_python(result)


def test_builds_validity_intervals_from_changes(spark):
    history = [
        ("add", 1),
        ("add", 2),
        ("remove", 100),
        ("add", 200),
        ("remove", 200),
        ("add", 300),
        ("hide", 400),
    ]
    changes = [
        ("l", "HTTP://Bad.Test./a/", "block", action, hour(offset))
        for action, offset in history
    ]
    changes += [
        ("l", None, "block", "add", hour(0)),
        ("l", "x.test", None, "add", hour(0)),
        (None,) * 5,
    ]
    intervals = [(hour(1), hour(2)), (hour(2), hour(100)), (hour(300), None)]
    assert_rows(
        build_validity_intervals(table(spark, changes, CHANGES_SCHEMA)),
        [("l", "bad.test/a", "block", *interval) for interval in intervals],
    )


def test_edge_case_urls_and_column_name_collisions(spark):
    # The credentials in these URLs are fake.
    verdicts = {
        " HTTPS://user:secret@WWW.Bad.Test.:8080/a#b": "block",
        "bad.test:80": "block",
        "//bad.test" + "/deep" * 20_000: "block",
        "http://bad.test@good.test/": "unlisted",
        "http://good.test/bad.test?bad.test": "unlisted",
        "http://[::1]/": "unlisted",
        "": "no_host",
        "/relative": "no_host",
        None: "no_host",
    }
    rows = [
        *((url, hour(5), "old", 1) for url in verdicts),
        ("http://bad.test", None, "old", 1),
    ]
    captures = table(spark, rows, f"{CAPTURES_SCHEMA}, verdict string, period int")
    result = apply_url_lists(
        captures,
        table(spark, [(None, "bad.test", "block", "add", hour(5))], CHANGES_SCHEMA),
    )
    assert result.columns == [
        *captures.columns,
        "list_name",
        "pattern",
        "listed_since",
        "kept",
    ]
    assert_rows(
        result.select("url", "verdict"),
        [*verdicts.items(), ("http://bad.test", "undated")],
    )


def test_empty_tables(spark):
    changes = table(spark, [("l", "a.test", "block", "add", hour(0))], CHANGES_SCHEMA)
    assert apply_url_lists(table(spark, [], CAPTURES_SCHEMA), changes).collect() == []
    assert (
        apply_url_lists(
            table(spark, [("a.test", hour(1))], CAPTURES_SCHEMA), changes.limit(0)
        )
        .first()
        .kept
    )
