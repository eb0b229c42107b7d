"""Call-record load: outcomes against a brute-force Python classifier, typing,
header checks, reruns and the load's side outputs."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from switchyard.functions import text
from switchyard.functions.timestamps import parse_space_timestamp
from switchyard.plans import cdr_load as cl
from switchyard.schemas import CDR_HEADER, TRAFFIC_COLUMNS
from switchyard.sources.tables import read_table

DIGITS = str.maketrans("۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩", "01234567890123456789")


def _digits(text):
    return re.fullmatch(r"[0-9]+", text.translate(DIGITS)) is not None


def _timestamp(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})",
                     text.translate(DIGITS))
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def _number(text):
    t = text.translate(DIGITS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def brute_force(lines: pd.DataFrame, allow_missing_callee=False):
    """file_name, line_no, outcome, reason, typed row — by plain Python."""
    out = {}
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        texts = {}
        for r in group.itertuples():
            t = r.line
            if r.line_no == 1 and t.startswith("﻿"):
                t = t[1:]
            if t.endswith("\r"):
                t = t[:-1]
            texts[r.line_no] = t
        header_ok = texts.get(1) == CDR_HEADER
        for no, t in texts.items():
            if no == 1 or t == "":
                continue
            fields = next(csv.reader([t]))
            row = None
            if not header_ok:
                reason = "bad_header"
            elif len(fields) != 10:
                reason = "malformed"
            else:
                ts, caller, callee, kind, c1, c2, dur, vol, cost, roam = fields
                tsv = _timestamp(ts)
                durv, volv, costv = _number(dur), _number(vol), _number(cost)
                if caller == "":
                    reason = "missing_caller"
                elif kind not in ("voice", "sms", "data"):
                    reason = "bad_event_type"
                elif kind == "voice" and dur == "":
                    reason = "missing_duration"
                elif kind == "data" and vol == "":
                    reason = "missing_volume"
                elif not _digits(caller):
                    reason = "bad_caller"
                elif callee == "" and not allow_missing_callee:
                    reason = "missing_callee"
                elif callee != "" and not _digits(callee):
                    reason = "bad_callee"
                elif tsv is None:
                    reason = "bad_timestamp"
                elif int(caller.translate(DIGITS)) >= 2 ** 63 or (callee != "" and int(callee.translate(DIGITS)) >= 2 ** 63):
                    reason = "bad_number"
                elif (durv is None or volv is None or costv is None
                      or not -2 ** 31 <= math.trunc(costv) < 2 ** 31):
                    reason = "bad_measure"
                elif not re.fullmatch(r"[+-]?[0-9]+", roam.translate(DIGITS)):
                    reason = "bad_flag"
                elif len(c1) > 64 or len(c2) > 64:
                    reason = "city_too_long"
                else:
                    reason = None
                    row = (tsv, int(caller.translate(DIGITS)),
                           int(callee.translate(DIGITS)) if callee != "" else None, kind, c1, c2,
                           float(durv), float(volv), math.trunc(costv),
                           int(roam.translate(DIGITS)) != 0)
            outcome = ("accepted" if reason is None else
                       "dropped" if reason in cl.DROP_RULES else "quarantined")
            out[(name, no)] = (outcome, reason, row)
    return out


@pytest.fixture(params=["data_dir", "odd_dir"])
def lines(request, spark):
    folder = request.getfixturevalue(request.param)
    return read_table(spark, folder, "cdr_lines")


def test_outcomes_match_brute_force(lines):
    expected = brute_force(lines.toPandas())
    got = {(r.file_name, r.line_no): (r.outcome, r.reason) for r in cl.line_outcomes(lines).collect()}
    assert got == {k: v[:2] for k, v in expected.items()}


@pytest.mark.parametrize("allow", [False, True])
def test_typed_rows_match_brute_force(lines, allow):
    expected = brute_force(lines.toPandas(), allow_missing_callee=allow)
    classified = cl.classify_lines(lines, allow_missing_callee=allow)
    got = sorted(tuple(r) for r in cl.accepted_records(classified).collect())
    want = sorted(v[2] for v in expected.values() if v[0] == "accepted")
    assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in want]


def test_keep_empty_callee_contains_standard_load(lines):
    strict = cl.accepted_records(cl.classify_lines(lines))
    loose = cl.accepted_records(cl.classify_lines(lines, allow_missing_callee=True))
    assert strict.exceptAll(loose).count() == 0
    assert loose.exceptAll(strict).where(F.col("callee_msisdn").isNotNull()).count() == 0


def test_header_check(spark):
    rows = [("a.csv", 1, "﻿" + CDR_HEADER + "\r"), ("a.csv", 2, "x\r"), ("a.csv", 3, "\r"),
            ("b.csv", 1, CDR_HEADER.replace("duration,volume", "volume,duration")), ("b.csv", 2, "y")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.file_name: tuple(r)[1:] for r in cl.header_check(df).collect()}
    assert got == {"a.csv": (True, True, True, 1), "b.csv": (False, False, False, 1)}


def test_ingest_appends_and_quarantines(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "cdr_lines")
    table, quarantine = f"{scratch}/traffic", f"{scratch}/quarantine"
    first = cl.ingest_lines(spark, lines, table, quarantine)["accepted"]
    outcomes = cl.line_outcomes(lines)
    assert first == outcomes.where(F.col("outcome") == "accepted").count()
    second = cl.ingest_lines(spark, lines, table, quarantine)["accepted"]
    loaded = spark.read.parquet(table)
    assert loaded.columns == TRAFFIC_COLUMNS
    assert loaded.count() == first + second == 2 * first
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == 2 * outcomes.where(F.col("outcome") != "accepted").count()
    assert set(rejected.columns) == {"file_name", "line_no", "outcome", "reason", "line"}


def test_late_records_count_accepted_lines(spark, data_dir):
    lines = read_table(spark, data_dir, "cdr_lines")
    expected = brute_force(lines.toPandas())
    want = {}
    for (name, _), (outcome, _, row) in expected.items():
        if outcome != "accepted":
            continue
        delivery = dt.datetime.strptime(re.search(r"cdr_([0-9]{8})", name).group(1), "%Y%m%d").date()
        late = (delivery - row[0].date()).days
        if late >= 1:
            want[(name, late)] = want.get((name, late), 0) + 1
    got = {(r.file_name, r.days_late): r.records for r in cl.late_records(lines).collect()}
    assert got == want


def test_header_only_file_loads_nothing(spark, scratch):
    df = spark.createDataFrame([("h.csv", 1, CDR_HEADER)], "file_name string, line_no long, line string")
    n = cl.ingest_lines(spark, df, f"{scratch}/traffic", f"{scratch}/quarantine")["accepted"]
    table = spark.read.parquet(f"{scratch}/traffic")
    assert n == 0 and table.count() == 0 and table.columns == TRAFFIC_COLUMNS


def test_digits_line_ends_and_times_of_unusual_text(spark):
    """Made-up values: only what has to change does, whatever else the text holds."""
    texts = ["12", "۱2٣", "é1", "", None, "a\r", "\r\r", "\r", "۴\r", "a\rb"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", text.ascii_digits(F.col("t")), text.strip_trailing_cr(F.col("t"))).orderBy("i").collect()
    assert [r[1] for r in got] == ["12", "123", "é1", "", None, "a\r", "\r\r", "\r", "4\r", "a\rb"]
    assert [r[2] for r in got] == ["12", "۱2٣", "é1", "", None, "a", "\r", "", "۴", "a\rb"]
    times = {"2025-06-01 01:02:03": dt.datetime(2025, 6, 1, 1, 2, 3), "2025-6-1 1:2:3": dt.datetime(2025, 6, 1, 1, 2, 3),
             "2025-02-30 01:02:03": None, "2025-6-1 24:00:00": None, "2025-06-01T01:02:03": None, "2025-06-01 01:02:03 ": None}
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r[0]: r[1] for r in rows.select("t", parse_space_timestamp(F.col("t"))).collect()} == times


def test_rules_and_digits_are_applied_once(spark):
    """A filter on the outcome, as for late or rejected records, applies no rule a second time."""
    lines = spark.createDataFrame([("a.csv", 1, CDR_HEADER)], "file_name string, line_no long, line string")
    for classified in (cl.classify_lines(lines), cl.classify_lines(lines).where("outcome = 'accepted'")):
        plan = classified._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("THEN missing_caller") == 1
        assert plan.count("translate(") == 7  # fields that hold digits
