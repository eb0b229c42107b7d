"""Profile repair and typing against plain Python, duplicates and upserts."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from switchyard.plans import profiles as pr
from switchyard.session import table_name
from switchyard.sources.tables import read_table


def _brute(lines):
    typed, rejects = [], {}
    for r in lines.itertuples():
        text = r.line[1:] if r.line_no == 1 and r.line.startswith("﻿") else r.line
        text = text.strip('"\r\n')
        if text in ("", pr.PROFILE_HEADER):
            continue
        fields = next(csv.reader([text]))
        reason = None
        if len(fields) != 4:
            reason = "field_count"
        else:
            uid, name, date, loc = fields
            if uid and not (re.fullmatch(r"[+-]?[0-9]+", uid) and -2 ** 31 <= int(uid) < 2 ** 31):
                reason = "bad_user_id"
            elif date:
                try:
                    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
                        raise ValueError
                    dt.date.fromisoformat(date)
                except ValueError:
                    reason = "bad_date"
        if reason:
            rejects[(r.file_name, r.line_no)] = (text, reason)
        else:
            typed.append((int(uid) if uid else None, name or None,
                          dt.date.fromisoformat(date) if date else None, loc or None))
    return typed, rejects


@pytest.fixture(params=["data_dir", "odd_dir"])
def lines(request, spark):
    return read_table(spark, request.getfixturevalue(request.param), "profile_lines")


def test_repair_strips_ends_only(spark):
    # made-up export lines for the test
    rows = [("p.csv", 1, '﻿"user_id,name,registration_date,location"\r'),
            ("p.csv", 2, '""7,A "B" C,2020-01-01, X ""\r'), ("p.csv", 3, "\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [r.repaired for r in pr.repair_lines(df).orderBy("line_no").collect()]
    assert got == ["user_id,name,registration_date,location", '7,A "B" C,2020-01-01, X ', ""]


def test_typed_and_rejects_match_brute_force(lines):
    typed, rejects = _brute(lines.toPandas())
    got = sorted(map(str, map(tuple, pr.typed_profiles(lines).collect())))
    assert got == sorted(map(str, typed))
    got_rejects = {(r.file_name, r.line_no): (r.repaired, r.reason)
                   for r in pr.profile_rejects(lines).collect()}
    assert got_rejects == rejects


def test_duplicates_and_current(lines, spark, scratch):
    typed, _ = _brute(lines.toPandas())
    counts = {}
    for uid, _, _, loc in typed:
        if uid is not None:
            counts.setdefault(uid, []).append(loc)
    want = {u: (len(v), len({x for x in v if x is not None})) for u, v in counts.items() if len(v) > 1}
    got = {r.user_id: (r.profile_rows, r.locations) for r in pr.duplicate_users(pr.typed_profiles(lines)).collect()}
    assert got == want

    positioned = pr.typed_profiles(lines, keep_position=True)
    table = table_name(scratch)
    first = {tuple(r) for r in pr.upsert_profiles(spark, positioned, table, scratch).collect()}
    again = {tuple(r) for r in pr.upsert_profiles(spark, positioned, table, scratch).collect()}
    assert first == again
    assert len(first) == len(counts)
    latest = {}
    for r in positioned.collect():
        if r.user_id is not None:
            key = (r.file_name, r.line_no)
            if r.user_id not in latest or key > latest[r.user_id][0]:
                latest[r.user_id] = (key, (r.user_id, r.name, r.registration_date, r.location))
    assert first == {v[1] for v in latest.values()}


def test_load_writes_typed_rows_and_quarantine(spark, lines, scratch):
    typed, rejects = _brute(lines.toPandas())
    n = pr.load_profiles(spark, lines, f"{scratch}/profiles", f"{scratch}/rejects")
    assert n == len(typed) == spark.read.parquet(f"{scratch}/profiles").count()
    assert spark.read.parquet(f"{scratch}/rejects").count() == len(rejects)
