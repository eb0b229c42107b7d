"""Event flattening, quarantine and enrichment against plain-Python JSON parsing."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from switchyard.plans import events as ev
from switchyard.plans.profiles import typed_profiles
from switchyard.schemas import ENRICHED_COLUMNS, EVENT_FILES_SCHEMA
from switchyard.sources.tables import read_table

TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def _brute(files):
    typed, rejects, keys = [], set(), set()
    for f in files.itertuples():
        try:
            arr = json.loads(f.body)
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            rejects.add((f.file_name, None))
            continue
        for i, e in enumerate(arr, 1):
            e = e if isinstance(e, dict) else {}
            d = e.get("details")
            if isinstance(d, dict):
                keys |= set(d)
            ts = e.get("timestamp")
            t = None
            if isinstance(ts, str) and TS.fullmatch(ts):
                try:
                    t = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ")
                except ValueError:
                    t = None
            if t is None:
                rejects.add((f.file_name, i))
            else:
                typed.append((e.get("user_id"), e.get("event_type"), t, d))
    return typed, rejects, keys


@pytest.fixture(params=["data_dir", "odd_dir"])
def files(request, spark):
    return read_table(spark, request.getfixturevalue(request.param), "event_files")


def test_flatten_and_rejects_cover_every_element(files):
    typed, rejects, keys = _brute(files.toPandas())
    flat = ev.flatten_events(files).collect()
    assert len(flat) == len(typed)
    got = sorted(str((r.user_id, r.event_type, r.timestamp, r.event_date)) for r in flat)
    assert got == sorted(str((u, k, t, t.date())) for u, k, t, _ in typed)
    got_rejects = {(r.file_name, r.element_no) for r in ev.parse_rejects(files).collect()}
    assert got_rejects == rejects


def test_details_raw_holds_every_key(files):
    typed, _, keys = _brute(files.toPandas())
    want = sorted(json.dumps({k: d.get(k) for k in keys}, sort_keys=True) if isinstance(d, dict) else "null"
                  for _, _, _, d in typed)
    rows = ev.flatten_events(files).select("details_raw", "price", "page_url").collect()
    got = sorted(json.dumps(json.loads(r.details_raw), sort_keys=True) if r.details_raw else "null"
                 for r in rows)
    assert got == want


def test_bad_bodies_and_elements(spark):
    # made-up event files for the test
    rows = [("a.json", dt.datetime(2024, 1, 2), '{"not": "an array"}'),
            ("b.json", dt.datetime(2024, 1, 2),
             '[{"user_id": 1, "event_type": "x", "timestamp": "2024-02-30T00:00:00Z"},'
             ' {"user_id": 2, "event_type": "y", "timestamp": 5},'
             ' {"user_id": 3, "event_type": "z", "timestamp": "2024-01-01T10:00:00Z", "details": null},'
             ' {"user_id": null, "event_type": "w", "timestamp": "2024-01-01T10:00:00Z", "details": {"a": 1}}]'),
            ("c.json", dt.datetime(2024, 1, 2), "[]")]
    df = spark.createDataFrame(rows, EVENT_FILES_SCHEMA)
    rejects = {(r.file_name, r.element_no, r.timestamp_text) for r in ev.parse_rejects(df).collect()}
    assert rejects == {("a.json", None, None), ("b.json", 1, "2024-02-30T00:00:00Z"), ("b.json", 2, None)}
    flat = {r.user_id: r for r in ev.flatten_events(df).collect()}
    assert flat[3].details_raw is None and flat[3].price is None
    assert json.loads(flat[None].details_raw) == {"a": 1}


def test_enrich_keeps_events_and_multiplies_by_profiles(spark, request, files, scratch):
    folder = request.getfixturevalue(request.node.callspec.params["files"])
    profiles = typed_profiles(read_table(spark, folder, "profile_lines"))
    flat = ev.flatten_events(files)
    out = f"{scratch}/enriched"
    ev.write_enriched(ev.enrich(ev.assign_event_ids(flat), profiles), out)
    back = ev.read_enriched(spark, out)
    assert back.columns == ENRICHED_COLUMNS
    per_user = {r.user_id: r.n for r in profiles.groupBy("user_id").agg(F.count("*").alias("n")).collect()
                if r.user_id is not None}
    expected = sum(per_user.get(r.user_id, 1) if r.user_id is not None else 1
                   for r in flat.select("user_id").collect())
    rows = back.collect()
    assert len(rows) == expected
    by_id = {}
    for r in rows:
        assert str(uuid.UUID(r.event_id)) == r.event_id and uuid.UUID(r.event_id).version == 4
        by_id.setdefault(r.event_id, []).append(r)
    for group in by_id.values():
        assert len({(g.user_id, g.timestamp, g.event_type) for g in group}) == 1
        assert len(group) == per_user.get(group[0].user_id, 1) if group[0].user_id is not None else 1
    # a rerun replaces the dates it writes
    ev.write_enriched(ev.enrich(ev.assign_event_ids(flat), profiles), out)
    assert ev.read_enriched(spark, out).count() == expected


def test_times_ignore_the_session_time_zone(spark):
    # made-up event file for the test: 02:30 falls in New York's daylight-saving gap
    from switchyard.functions.timestamps import truncate_to_hour
    rows = [("d.json", dt.datetime(2024, 3, 11),
             '[{"user_id": 1, "event_type": "x", "timestamp": "2024-03-10T02:30:00Z"}]')]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = ev.flatten_events(spark.createDataFrame(rows, EVENT_FILES_SCHEMA))
        row = df.select("timestamp", "event_date", truncate_to_hour(F.col("timestamp")).alias("h")).first()
        assert row.timestamp == dt.datetime(2024, 3, 10, 2, 30)
        assert row.event_date == dt.date(2024, 3, 10)
        assert row.h == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_positional_ids_are_v4_distinct_and_stable_per_run(spark, data_dir, scratch):
    files = read_table(spark, data_dir, "event_files")
    positioned = ev.events_with_details(files, keys=[])
    one = {(r.file_name, r.element_no): r.event_id
           for r in ev.assign_event_ids(positioned, salt="a").select("file_name", "element_no", "event_id").collect()}
    again = {(r.file_name, r.element_no): r.event_id
             for r in ev.assign_event_ids(positioned, salt="a").select("file_name", "element_no", "event_id").collect()}
    other = ev.assign_event_ids(positioned, salt="b").select("event_id").collect()
    assert one == again
    assert len(set(one.values())) == len(one)
    assert not set(one.values()) & {r.event_id for r in other}
    for value in one.values():
        parsed = uuid.UUID(value)
        assert str(parsed) == value and parsed.version == 4 and parsed.variant == uuid.RFC_4122

    ev.enrich_files(files, read_table(spark, data_dir, "profile_lines"), f"{scratch}/out", f"{scratch}/q")
    back = ev.read_enriched(spark, f"{scratch}/out")
    assert back.select("event_id").distinct().count() == ev.flatten_events(files).count()
    assert spark.read.parquet(f"{scratch}/q/events").count() == ev.parse_rejects(files).count()


def test_completing_details_parses_each_text_once(spark):
    texts = ['{"a":1,"b":"x"}', '{"c":{"d":null}}', None]
    done = ev.complete_details(spark.createDataFrame([(t,) for t in texts], "details_raw string"))
    assert [r.details_raw for r in done.collect()] == [
        '{"a":1,"b":"x","c":null}', '{"a":null,"b":null,"c":{"d":null}}', None]
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parseJson", plan)) == 1
