"""Items bought together and page transitions against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from switchyard.plans import app_journeys as aj
from switchyard.plans.event_reports import user_sessions
from switchyard.plans.events import flatten_events
from switchyard.sources.tables import read_table

SCHEMA = "user_id long, event_type string, timestamp timestamp_ntz, event_date date, page_url string, item_id string"


def also_bought(rows) -> list[tuple]:
    baskets = defaultdict(set)
    for user, kind, item in rows:
        if kind == "purchase" and user is not None and item is not None:
            baskets[user].add(item)
    common = Counter((a, b) for items in baskets.values() for a in items for b in items if a != b)
    common = {pair: n for pair, n in common.items() if n >= 2}
    of_item = defaultdict(list)
    for (a, _), n in common.items():
        of_item[a].append(n)
    ranked = [(a, b, n, 1 + sum(other > n for other in of_item[a])) for (a, b), n in common.items()]
    return sorted(row for row in ranked if row[3] <= 10)


@pytest.mark.parametrize("block", [500, 7])
def test_items_with_common_buyers(spark, monkeypatch, block):
    monkeypatch.setattr(aj, "BASKET_BLOCK", block)
    draw = random.Random(3)  # purchases made up for the test; users 1 and 2 buy nearly everything
    rows = [(draw.choice([1, 1, 2, 2, *range(3, 30), None]), draw.choice(["purchase", "purchase", "add_to_cart"]),
             draw.choice([None, *(f"item {i}" for i in range(40))])) for _ in range(900)]
    now = dt.datetime(2023, 10, 20)
    events = spark.createDataFrame([(user, kind, now, now.date(), None, item) for user, kind, item in rows + rows[:99]], SCHEMA)
    assert sorted(map(tuple, aj.items_also_bought(events).collect())) == also_bought(rows)


def test_one_buyer_of_thousands_of_items(spark):
    now = dt.datetime(2023, 10, 20)
    rows = [(1, "purchase", now, now.date(), None, f"{i:04}") for i in range(3_000)]
    rows += [(2 + i % 9, "purchase", now, now.date(), None, f"{i:04}") for i in range(0, 3_000, 10)]
    got = sorted(map(tuple, aj.items_also_bought(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == also_bought([(row[0], row[1], row[5]) for row in rows])


def transitions(rows) -> dict:
    """(page, next page): (transitions, users, share), user by user."""
    of_user = defaultdict(set)
    for user, kind, at, page in rows:
        if user is not None:
            of_user[user].add((at, page if kind == "page_view" and page is not None else ""))
    steps = Counter()
    users = defaultdict(set)
    for user, seen in of_user.items():
        last_at, last_page = None, None
        for at, page in sorted(seen, key=lambda event: (event[0], event[1].encode())):
            if last_page and at - last_at > dt.timedelta(minutes=30):
                steps[last_page, None] += 1
                users[last_page, None].add(user)
                last_page = None
            if page and last_page:
                steps[last_page, page] += 1
                users[last_page, page].add(user)
            last_at, last_page = at, page or last_page
        if last_page:
            steps[last_page, None] += 1
            users[last_page, None].add(user)
    views = Counter()
    for (page, _), n in steps.items():
        views[page] += n
    return {pair: (n, len(users[pair]), n / views[pair[0]]) for pair, n in steps.items()}


def test_transitions(spark):
    draw = random.Random(4)  # visits made up for the test; one user is never away for long
    start = dt.datetime(2023, 10, 20, 22)
    rows = [(draw.choice([1, 2, 3, None]), draw.choice(["page_view", "page_view", "search"]),
             start + dt.timedelta(seconds=60 * draw.randint(0, 1_500)), draw.choice(["/a", "/b", "/ü?x=1", None])) for _ in range(250)]
    rows += [(999, "page_view", start + dt.timedelta(seconds=draw.randint(0, 40_000)), draw.choice(["/a", "/b"])) for _ in range(400)]
    events = spark.createDataFrame([(user, kind, at, at.date(), page, None) for user, kind, at, page in rows + rows[:50]], SCHEMA)
    got = {(row.page_url, row.next_page_url): tuple(row)[2:] for row in aj.page_transitions(events).collect()}
    assert got == transitions(rows)


def test_exits_equal_sessions_with_a_view(spark, odd_dir):
    events = flatten_events(read_table(spark, odd_dir, "event_files"), keys=[]).cache()
    got = aj.page_transitions_report(spark, odd_dir).collect()
    rows = [(row.user_id, row.event_type, row.timestamp, row.page_url)
            for row in events.select("user_id", "event_type", "timestamp", "page_url").collect()]
    assert {(row.page_url, row.next_page_url): tuple(row)[2:] for row in got} == transitions(rows)
    views = events.where("event_type = 'page_view' and page_url is not null and user_id is not null")
    seen = views.select("user_id", "timestamp").distinct().withColumnRenamed("user_id", "viewer")
    sessions = user_sessions(events)
    viewed = sessions.join(seen, (sessions.user_id == seen.viewer) & seen.timestamp.between(
        sessions.session_start, sessions.session_end), "left_semi").count()
    assert sum(row.transitions for row in got if row.next_page_url is None) == viewed
