"""Recommendations against a plain version, against best sellers, and that the future can't change them."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from switchyard.plans import recommendations
from switchyard.plans.events import flatten_events
from switchyard.plans.recommendations import recommend_items
from switchyard.sources.tables import read_table

DAY = dt.date(2025, 6, 2)
SCHEMA = "user_id long, event_type string, item_id string, event_date date"


def people_by_item(rows: list[tuple], event_type: str) -> dict[str, set[int]]:
    found = defaultdict(set)
    for user, kind, item, day in rows:
        if user is not None and kind == event_type and item is not None and day and day < DAY:
            found[item].add(user)
    return found


def plain_recommendations(rows: list[tuple], k: int, caution: int) -> set[tuple]:
    """Every user against every item."""
    buyers, carters = people_by_item(rows, "purchase"), people_by_item(rows, "add_to_cart")
    everyone = set().union(*buyers.values())
    related = {}
    for item, people in buyers.items():
        common = {other: len(people & buyers[other]) for other in buyers if other != item}
        common = {other: n for other, n in common.items() if n >= 2}
        least = sorted(common.values(), reverse=True)[:k][-1] if common else 0
        related[item] = {other: n for other, n in common.items() if n >= least}
    then = {(user, item) for user, kind, item, day in rows if kind == "purchase" and day == DAY}
    result = set()
    for user in {row[0] for row in rows if row[0] is not None and row[3] and row[3] < DAY}:
        scored = []
        for item in buyers:
            if user in buyers[item]:
                continue
            share = len(buyers[item]) / len(everyone)
            groups = [(related[own][item], len(buyers[own])) for own in buyers if user in buyers[own] and item in related[own]]
            if user in carters[item]:
                groups.append((len(carters[item] & buyers[item]), len(carters[item])))
            chance = max([share, *((both + caution * share) / (people + caution) for both, people in groups)])
            scored.append((-chance, item))
        result |= {(user, rank, item, (user, item) in then) for rank, (_, item) in enumerate(sorted(scored)[:k], 1)}
    return result


@pytest.mark.parametrize("best_sellers", [1_000, 4])
def test_equals_plain_version(spark, monkeypatch, best_sellers):
    """Purchases made up for the test: one user owns nearly everything, some rows lack a value."""
    monkeypatch.setattr(recommendations, "BEST_SELLERS", best_sellers)
    draw = random.Random(5)
    rows = [(draw.randint(1, 25), draw.choice(["purchase", "purchase", "add_to_cart", "page_view"]),
             f"item {int(draw.paretovariate(0.8)) % 30:02}", DAY - dt.timedelta(draw.randint(0, 3))) for _ in range(300)]
    rows += [(99, "purchase", f"item {n:02}", DAY - dt.timedelta(1)) for n in range(28)]
    rows += [(None, "purchase", "item 01", DAY - dt.timedelta(1)), (3, "purchase", None, DAY), (4, "purchase", "item 02", None),
             (50, None, None, DAY - dt.timedelta(1)), (51, "purchase", "item 01", DAY), (3, "purchase", "later", DAY + dt.timedelta(1))]
    got = recommend_items(spark.createDataFrame(rows, SCHEMA), DAY, k=5, caution=3).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_recommendations(rows, 5, 3)


def test_finds_as_much_as_best_sellers_do(spark):
    files = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "event_files")
    rows = [tuple(row) for row in flatten_events(files, keys=[]).select("user_id", "event_type", "item_id", "event_date")
            .where("user_id is not null").collect()]
    last = max(row[3] for row in rows if row[3])
    events = spark.createDataFrame(rows, SCHEMA)
    got = {(row.user_id, row.item_id): (row.rank, row.bought) for row in recommend_items(events, last).collect()}
    buyers, owned, then = defaultdict(set), defaultdict(set), set()
    for user, kind, item, day in rows:
        if kind == "purchase" and item and day == last:
            then.add((user, item))
        elif kind == "purchase" and item and day:
            buyers[item].add(user)
            owned[user].add(item)
    order = sorted(buyers, key=lambda item: (-len(buyers[item]), item))
    hits = 0
    for user in {row[0] for row in rows if row[3] and row[3] < last}:
        best = [item for item in order[:10 + len(owned[user])] if item not in owned[user]][:10]
        hits += sum((user, item) in then for item in best)
    assert hits >= 50 and sum(bought for _, bought in got.values()) >= 0.9 * hits

    past = events.where(F.col("event_date") < F.lit(last))
    assert {(row.user_id, row.item_id): row.rank for row in recommend_items(past, last).collect()} == {
        pair: rank for pair, (rank, _) in got.items()}


def test_without_purchases(spark):
    assert recommend_items(spark.createDataFrame([(1, "page_view", None, DAY - dt.timedelta(1))], SCHEMA), DAY).count() == 0
    assert recommend_items(spark.createDataFrame([], SCHEMA), DAY).count() == 0
