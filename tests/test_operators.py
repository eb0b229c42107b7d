"""Ranking and time-ordered operators against brute force, with a hot key."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from switchyard.operators.ranking import rank_all, top_k_with_ties
from switchyard.plans.event_reports import location_daily_activity_report, user_sessions_report
from switchyard.plans.traffic_analytics import data_sessions_report, subscriber_longest_silence_report


def _values(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 8, 8, 8, 13] + list(range(20, 60)))) for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long")


def test_rank_all_matches_window_rank(spark):
    df = _values(spark)
    order = Window.orderBy(F.desc_nulls_first("v"))
    want = {r.id: (r.r, r.d) for r in df.select("id", F.rank().over(order).alias("r"),
                                                F.dense_rank().over(order).alias("d")).collect()}
    got = {r.id: (r.rank, r.dense_rank) for r in rank_all(df, "v", partitions=5).collect()}
    assert got == want


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 9), (3, 9), (4, 9), (5, 1)], "id long, v long")
    got = [(r.id, r.rank) for r in top_k_with_ties(df, "v", 2, tie_break=["id"]).collect()]
    assert got == [(1, 1), (2, 2), (3, 2), (4, 2)]


def _timeline(spark, seed=3):
    """A hot key with many rows and repeated times, plus sparse keys."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 6, 1)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.randint(2, 30)
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 2]) * 600 + rnd.randint(0, 86400 * 3))
        rows.append((key, t, rnd.randint(0, 5)))
    rows += [(1, base, 1), (1, base, 1), (99, base, 3)]
    return rows, spark.createDataFrame(rows, "k long, ts timestamp_ntz, x long")


@pytest.mark.parametrize("job", [data_sessions_report, subscriber_longest_silence_report, user_sessions_report,
                                 location_daily_activity_report])
def test_input_is_read_once(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    tables = re.findall(r"Relation \[([^\]]+)\]", plan)
    assert tables and len(tables) == len({re.sub(r"#\d+L?", "", table) for table in tables})
