"""Concurrent and double-reported calls against SQL and against counting second by second."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

import oracle
from switchyard.plans import voice_calls as vc
from switchyard.schemas import TRAFFIC_SCHEMA

NIGHT = dt.datetime(2025, 6, 1, 23, 59, 0)


@pytest.mark.parametrize("name", ["city_peak_concurrent_calls", "double_reported_calls"])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    oracle.assert_same(getattr(vc, f"{name}_report")(spark, folder), oracle.duck(folder), getattr(vc, f"{name.upper()}_SQL"))


def invented_calls(seed: int, count: int) -> list[tuple]:
    """Calls made up for the test, close together around midnight, some of them loaded twice."""
    draw = random.Random(seed)
    rows = [(NIGHT + dt.timedelta(seconds=draw.randint(0, 120)), draw.randint(1, 3), draw.choice([7, 8, None]),
             draw.choice(["voice", "voice", "sms"]), draw.choice(["A", "", None]), "B",
             draw.choice([0.0, 0.5, 7.2, 30.0, 61.0, 86_400.0, 90_000.0, None]), 0.0, draw.choice([None, 1, 2]), False)
            for _ in range(count)]
    return rows + rows[:20] + [(None, *rows[0][1:])]


def test_peaks_around_midnight(spark):
    rows = invented_calls(1, 120)
    got = {(row.caller_city, row.day): (row.peak_calls, row.peak_at)
           for row in vc.peak_concurrent_calls(spark.createDataFrame(rows, TRAFFIC_SCHEMA), slice_seconds=20).collect()}
    want: dict = {}
    calls = [(row[4], row[0], row[0] + dt.timedelta(seconds=-(-row[6] // 1)))
             for row in set(rows) if row[0] and row[3] == "voice" and row[6] and row[6] <= 86_400]
    moments = {at for _, start, end in calls for at in (start, dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 3)) if at < end}
    for city in {city for city, _, _ in calls}:
        for at in sorted(moments):
            running = sum(place == city and start <= at < end for place, start, end in calls)
            if running > want.get((city, at.date()), (0,))[0]:
                want[city, at.date()] = running, at
    assert got == want


def test_pairs_across_slices_and_midnight(spark):
    rows = invented_calls(2, 200)
    got = vc.double_reported_calls(spark.createDataFrame(rows, TRAFFIC_SCHEMA)).collect()
    records = [row for row in set(rows) if row[0] and row[2] and row[3] == "voice"]
    want = []
    for pair in combinations(records, 2):
        a, b = sorted(pair, key=lambda row: (row[0], row[8] or 0))
        if a[1:3] == b[1:3] and b[0] - a[0] <= dt.timedelta(seconds=5):
            want.append((*a[1:3], a[0], b[0], a[8], b[8]))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
