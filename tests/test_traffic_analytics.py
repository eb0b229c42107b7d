"""Traffic analytics against SQL oracles, and approximate ones against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from switchyard.plans import traffic_analytics as ta
from switchyard.sources.tables import read_table

SQL_CASES = sorted(n[:-4].lower() for n in dir(ta) if n.endswith("_SQL"))
WRITERS = {"traffic_dedup": ta.traffic_dedup_job,
           "traffic_partition_by_day": ta.traffic_partition_by_day_job,
           "traffic_duplicate_rows": ta.traffic_duplicate_rows_report}


def _job(name):
    return WRITERS.get(name) or getattr(ta, f"{name}_report")


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    sql = getattr(ta, f"{name.upper()}_SQL")
    oracle.assert_same(_job(name)(spark, folder), oracle.duck(folder), sql)


def _exact(con, sql):
    return {tuple(r[:-1]): r[-1] for r in con.sql(sql).fetchall()}


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_daily_active_subscribers_within_two_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(oracle.duck(folder), """
        SELECT CAST(timestamp AS DATE), event_type, count(DISTINCT caller_msisdn)
        FROM sub_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2""")
    got = ta.daily_active_subscribers_report(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.subscribers_estimate - exact[(r.day, r.event_type)]) <= 0.02 * exact[(r.day, r.event_type)]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_distinct_callees_approx(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(oracle.duck(folder), """
        SELECT caller_msisdn, count(DISTINCT callee_msisdn) FROM sub_traffic
        WHERE event_type IN ('voice', 'sms') GROUP BY 1""")
    got = {r.caller_msisdn: r.distinct_callees_estimate
           for r in ta.subscriber_distinct_callees_approx_report(spark, folder).collect()}
    assert set(got) == {k[0] for k in exact}
    for (caller,), n in exact.items():
        if n < 20:
            assert got[caller] == n
        else:
            assert abs(got[caller] - n) <= 0.05 * n


def test_cost_quantiles_are_costs_near_the_rank(spark, odd_dir):
    traffic = read_table(spark, odd_dir, "sub_traffic")
    got = {r.event_type: r for r in ta.cost_quantiles_by_type(traffic).collect()}
    costs = {}
    for r in traffic.where(F.col("cost").isNotNull()).select("event_type", "cost").collect():
        costs.setdefault(r.event_type, []).append(r.cost)
    for kind, values in costs.items():
        values.sort()
        n = len(values)
        row = got[kind]
        assert row.records == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first = values.index(int(v))
            last = n - 1 - values[::-1].index(int(v))
            assert first - 0.001 * n - 1 <= q * n <= last + 1 + 0.001 * n


def test_heavy_hitters_are_the_top_counts(spark, data_dir):
    exact = _exact(oracle.duck(data_dir), """
        SELECT callee_msisdn, count(*) FROM sub_traffic WHERE callee_msisdn IS NOT NULL GROUP BY 1""")
    counts = sorted(exact.values(), reverse=True)
    c20 = counts[19]
    got = {r.callee_msisdn: r.contacts_estimate for r in ta.callee_heavy_hitters_report(spark, data_dir).collect()}
    assert len(got) <= 20
    for (number,), n in exact.items():
        if n >= 1.02 * c20:
            assert number in got
        if number in got:
            assert n >= 0.98 * c20 and abs(got[number] - n) <= 0.01 * n


def test_partitioned_table_reads_one_day(spark, data_dir, scratch):
    traffic = read_table(spark, data_dir, "sub_traffic")
    out = ta.partition_by_day(spark, traffic, f"{scratch}/by_day")
    one_day = out.where(F.col("day") == "2025-06-01")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one_day.count() == traffic.where(F.to_date("timestamp") == "2025-06-01").count()
    assert out.where(F.col("day").isNull()).count() == traffic.where(F.col("timestamp").isNull()).count()
