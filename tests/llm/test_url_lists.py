"""Tests for effective-dated URL lists against a change log replay. All hosts and logins are fake."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tastemill.llm.url_lists import ACTIONS, build_validity_intervals, with_block_status
from tests.llm.corpus import with_conflicting_columns
from tests.support import bag, create_df

CHANGES_SCHEMA = "list_name string, pattern string, action string, effective_on date, expires_on date"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def end_of_day(offset):
    return datetime(2024, 1, 1, 23, 59) + timedelta(offset)


def intervals_of(spark, changes):
    rows = [(*change[:3], day(change[3]), day(change[4])) for change in changes]
    return build_validity_intervals(create_df(spark, rows, CHANGES_SCHEMA))


def replay_changes(changes, host, path, as_of_day):
    """Return (blocked, n_active, list, pattern) using each entry's latest change up to `as_of_day`."""
    state = {}
    for list_name, pattern, action, start, end in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]), c[4] is None, c[4])
    ):
        if start <= as_of_day:
            state[list_name, pattern] = (
                action if end is None or as_of_day < end else "remove"
            )
    active = sorted(
        (-len(domain), -len(pattern), action != "block", list_name, pattern)
        for (list_name, pattern), action in state.items()
        for domain, slash, path_prefix in [pattern.partition("/")]
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"{slash}{path_prefix}/")
    )
    return (
        (not active[0][2], len(active), *active[0][3:])
        if active
        else (False, 0, None, None)
    )


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("a", "x.test", "block", 1, None),
        ("a", "HTTPS://X.test./", "remove", 5, None),
        *[("a", "x.test", "block", 8, 10)] * 2,
        ("a", "x.test", "remove", 8, None),
        ("a", "x.test", "allow", 20, None),
        (None, "x.test//p/?q", "block", 3, None),
        ("a", "expired.test", "block", 3, 3),
        ("a", "x.test", "block", None, None),
        ("a", "x.test", "unknown", 2, None),
        ("a", "x.test", None, 2, None),
        ("a", None, "block", 2, None),
        ("a", "/no/host", "block", 2, None),
    ]
    assert bag(intervals_of(spark, changes)) == bag(
        [
            ("a", "x.test", "", "block", day(1), day(5)),
            ("a", "x.test", "", "block", day(8), day(10)),
            ("a", "x.test", "", "allow", day(20), None),
            ("", "x.test", "/p", "block", day(3), None),
        ]
    )


def test_urls_match_on_whole_domain_labels_and_path_segments(spark):
    patterns = ["bad.test", "ok.test/forum", "[::1]"]
    blocked_by_url = {
        "https://user:secret@WWW.Bad.Test.:8080/x?y#z": True,
        " bad.test ": True,
        "//bad.test?x": True,
        "http://ok.test//forum/": True,
        "http://[::1]:80/": True,
        "http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000: True,
        "http://notbad.test/": False,
        "http://bad.test.example/": False,
        "http://bad.test@ok.test/?u=@bad.test": False,
        "http://ok.test/forums": False,
        "http://": False,
        "": False,
        None: False,
    }
    intervals = intervals_of(
        spark, [("a", pattern, "block", 0, None) for pattern in patterns]
    )
    captures = create_df(
        spark, [(url, end_of_day(0)) for url in blocked_by_url], CAPTURES_SCHEMA
    )
    actual = with_block_status(captures, intervals)
    assert dict(actual.select("url", "blocked").collect()) == blocked_by_url


def test_block_status_matches_change_log_replay(spark, either_plan):
    rng = random.Random(0)
    hosts = ["hot.test"] * 3 + ["a.hot.test", "b.a.hot.test", "c.test"]
    paths = ["", "/p", "/p/q"]
    changes = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            start := rng.randrange(5, 60),
            rng.choice([None, start + rng.randrange(12)]),
        )
        for _ in range(150)
    ]
    fetches = [tuple(map(rng.choice, (hosts, paths, range(70)))) for _ in range(900)]
    fetches += [("hot.test", "/p", 30)] * 450
    rows = [
        (f"http://{host}{path}?id=1", end_of_day(fetch_day))
        for host, path, fetch_day in fetches
    ]
    actual = with_block_status(
        create_df(spark, rows, CAPTURES_SCHEMA), intervals_of(spark, changes)
    )
    assert bag(row[:6] for row in actual.collect()) == bag(
        (*row, *replay_changes(changes, *fetch)) for row, fetch in zip(rows, fetches)
    )


def test_preserves_rows_with_null_or_empty_inputs(spark):
    intervals = intervals_of(spark, [("a", "x.test", "block", 0, None)])
    captures = with_conflicting_columns(
        create_df(spark, [("x.test", None)] * 2, CAPTURES_SCHEMA), "blocked"
    )
    expected = bag(
        (*row, False, 0, *[None] * 5) for row in captures.drop("blocked").collect()
    )
    assert bag(with_block_status(captures, intervals)) == expected
    assert bag(with_block_status(captures, intervals_of(spark, []))) == expected
    assert (
        with_block_status(create_df(spark, [], CAPTURES_SCHEMA), intervals).collect()
        == []
    )
    assert (
        build_validity_intervals(
            create_df(spark, [], CHANGES_SCHEMA).drop("expires_on")
        ).collect()
        == []
    )
