"""Traffic rankings: SQL oracles on the shared and odd tables, ties and nulls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

import oracle
from switchyard.plans import traffic_reports as tr
from switchyard.schemas import TRAFFIC_SCHEMA

CASES = [
    (tr.top_cities_voice_duration_report, tr.TOP_CITIES_VOICE_DURATION_SQL),
    (tr.top_cities_revenue_week_report, tr.TOP_CITIES_REVENUE_WEEK_SQL),
    (tr.top_cities_revenue_week_full_days_report, tr.TOP_CITIES_REVENUE_WEEK_FULL_DAYS_SQL),
    (tr.top_subscribers_cost_report, tr.TOP_SUBSCRIBERS_COST_SQL),
    (tr.top_roamers_data_volume_report, tr.TOP_ROAMERS_DATA_VOLUME_SQL),
    (tr.events_as_traffic_table, tr.EVENTS_AS_TRAFFIC_SQL),
    (tr.top_subscribers_cost_on_events_report, tr.TOP_SUBSCRIBERS_COST_ON_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    oracle.assert_same(job(spark, folder), oracle.duck(folder), sql)


def _ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def kept_rows(spark):
    """The six accepted records of the hand-made dirty file."""
    rows = [
        (_ts("2025-06-01 00:00:00"), 101, 201, "voice", "A", "B", 60.0, 0.0, 10, False),
        (_ts("2025-06-03 12:00:00"), 101, 202, "voice", "A", "A", 30.0, 0.0, 5, False),
        (_ts("2025-06-07 00:00:00"), 102, 201, "sms", "B", "A", 0.0, 0.0, 15, False),
        (_ts("2025-06-07 00:00:01"), 103, 201, "data", "C", "C", 0.0, 100.5, 20, True),
        (_ts("2025-06-04 08:00:00"), 104, 201, "data", "C", "", 0.0, 100.5, 7, True),
        (_ts("2025-06-05 01:02:03"), 105, 201, "voice", "", "B", 0.0, 0.0, 1, False),
    ]
    return spark.createDataFrame(rows, TRAFFIC_SCHEMA)


def test_voice_cities_in_rank_order(kept_rows):
    assert [r.city for r in tr.top_cities_by_voice_duration(kept_rows).collect()] == ["A", "B", ""]


def test_revenue_week_bounds_and_pivot(kept_rows):
    got = [tuple(r) for r in tr.top_cities_by_revenue(kept_rows).collect()]
    assert got == [("A", 15, 0, 0, 15, 1), ("B", 0, 15, 0, 15, 1), ("C", 0, 0, 7, 7, 3),
                   ("", 1, 0, 0, 1, 4)]


def test_subscriber_ties_survive_the_cut(kept_rows):
    got = [tuple(r) for r in tr.top_subscribers_by_cost(kept_rows, k=2).collect()]
    assert got == [(103, 20, 1), (101, 15, 2), (102, 15, 2)]


def test_roamers(kept_rows):
    got = [tuple(r) for r in tr.top_roamers_by_volume(kept_rows).collect()]
    assert got == [(103, 100.5, 1), (104, 100.5, 1)]


def test_null_total_ranks_first(spark):
    rows = [Row(timestamp=None, caller_msisdn=1, callee_msisdn=2, event_type="sms",
                caller_city="X", callee_city="Y", duration=0.0, volume=0.0, cost=None,
                is_roaming=None),
            Row(timestamp=None, caller_msisdn=2, callee_msisdn=1, event_type="sms",
                caller_city="X", callee_city="Y", duration=0.0, volume=0.0, cost=5,
                is_roaming=False)]
    df = spark.createDataFrame(rows, TRAFFIC_SCHEMA)
    got = [tuple(r) for r in tr.top_subscribers_by_cost(df).collect()]
    assert got == [(1, None, 1), (2, 5, 2)]


@pytest.mark.parametrize("job", [tr.top_cities_voice_duration_report, tr.top_cities_revenue_week_report,
                                 tr.top_subscribers_cost_report, tr.top_roamers_data_volume_report])
def test_report_plans_scan_once_and_limit_early(spark, data_dir, job):
    df = job(spark, data_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert plan.count("WindowGroupLimit") == 2  # partial before the exchange, final after
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
