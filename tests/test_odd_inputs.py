"""Raw input that once broke a load: very long fields, odd JSON keys, late and misdated records."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from switchyard.functions.text import csv_fields, strip_bom
from switchyard.plans.cdr_load import cdr_file_resend_check_report
from switchyard.plans.events import flatten_events, parse_rejects
from switchyard.plans.traffic_analytics import cost_outlier_days
from switchyard.sources.files import file_lines, read_files, read_lines, stream_files
from switchyard.streaming.traffic_stream import city_hourly, start_city_hourly


def test_long_and_quoted_csv_fields(spark):
    lines = {"a,b": (True, ["a", "b"]), '"x, y",': (True, ["x, y", ""]), '"say ""hi""",z': (True, ['say "hi"', "z"]),
             '"' + "c" * 300_000 + '",d': (True, ["c" * 300_000, "d"]), '"a",b,c': (False, None), '"a"': (False, None)}
    ok, fields = csv_fields(F.col("line"), 2)
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", ok.alias("ok"), fields.alias("f"))
    for row in rows.collect():
        assert (row.ok, row.f if row.ok else None) == lines[row.line]


def test_file_bodies_are_split_into_lines_once(spark):
    files = spark.createDataFrame([("a.csv", "h\n1\n\n2\n"), ("b.csv", ""), ("c.csv", None)], "file_name string, body string")
    lines = file_lines(files, header="h")
    assert sorted(map(tuple, lines.collect())) == [
        ("a.csv", 1, "h", True), ("a.csv", 2, "1", True), ("a.csv", 3, "", True), ("a.csv", 4, "2", True)]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and "split(" in step]


def test_any_detail_key_and_only_whole_user_ids(spark):
    # events made up for the test
    event = '{"user_id": %s, "event_type": "search", "timestamp": "2023-10-16T00:00:00Z", "details": {"it\'s": 1}}'
    body = "[" + ",".join(event % user for user in ("7", "7.9", "true")) + "]"
    files = spark.createDataFrame([("user_events_20231016_b001_0001.json", None, body)],
                                  "file_name string, received_at timestamp_ntz, body string")
    rows = flatten_events(files).collect()
    assert [row.user_id for row in rows] == [7, None, None]
    assert {row.details_raw for row in rows} == {'{"it\'s":1}'}


def test_text_elements_and_repeated_keys(spark):
    # events made up for the test
    good = '{"user_id": 1, "timestamp": "2023-10-16T00:00:00Z", "details": {"a": "{"}}'
    quoted = '"{\\"timestamp\\": \\"2023-10-16T00:00:00Z\\"}"'
    twice = '{"user_id": 2, "user_id": 3, "timestamp": "2023-10-16T00:00:00Z", "details": {"a": 1, "b": 5, "a": 2}}'
    bodies = [f"[{good}, {quoted}, 5, null]", f"[{twice}, {good}]"]
    files = spark.createDataFrame([(f"user_events_{i}.json", None, body) for i, body in enumerate(bodies)],
                                  "file_name string, received_at timestamp_ntz, body string")
    rows = sorted((row.user_id, row.details_raw) for row in flatten_events(files).collect())
    assert rows == [(1, '{"a":"{","b":null}')] * 2 + [(3, '{"a":2,"b":5}')]
    rejects = sorted((row.file_name, row.element_no, row.timestamp_text) for row in parse_rejects(files).collect())
    assert rejects == [("user_events_0.json", n, None) for n in (2, 3, 4)]


def test_lines_of_a_file_read_in_several_splits(spark, tmp_path):
    header = "a,b"
    (tmp_path / "long.csv").write_text("\ufeffa,b\r\n" + "".join(f"{i},{'x' * (i % 90)}\n" for i in range(5_000)))
    (tmp_path / "other.csv").write_text("b,a\n\n1,2")
    (tmp_path / "empty.csv").write_text("")
    want = file_lines(read_files(spark, str(tmp_path)), header=header)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_lines(spark, str(tmp_path), header=header)
        assert spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count() > 5
        want = want.withColumn("line", strip_bom(F.col("line")))
        assert sorted(lines.collect()) == sorted(want.select(lines.columns).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_resend_check(spark, data_dir):
    files: dict[str, Counter] = {}
    for table in ("cdr_lines", "cdr_resends"):
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect():
            lines = files.setdefault(row.file_name, Counter())
            if row.line_no != 1 and (text := row.line.rstrip("\r")):
                lines[text] += 1
    want = set()
    for name, again in files.items():
        first = files.get(name.replace("_resend.csv", ".csv")) if name.endswith("_resend.csv") else None
        if first is not None:
            want.add((name, name.replace("_resend.csv", ".csv"), first.total(), again.total(), (first & again).total(),
                      first == again))
    assert want and {tuple(row) for row in cdr_file_resend_check_report(spark, data_dir).collect()} == want


def test_streams_take_old_files(spark, scratch, tmp_path):
    for name, age in (("new.txt", 0), ("old.txt", 30 * 86_400)):
        path = tmp_path / name
        path.write_text(name)
        os.utime(path, (path.stat().st_mtime - age,) * 2)
    query = (stream_files(spark, str(tmp_path), 1).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert {row.body for row in spark.read.parquet(f"{scratch}/out").collect()} == {"new.txt", "old.txt"}


def test_a_misdated_record_removes_nothing(spark, scratch):
    columns = ("timestamp '{}' as t, 1L as caller, 2L as callee, 'voice' as kind, 'Varzan' as city, 'Varzan' as other, "
               "cast(60 as float) as duration, cast(0 as float) as volume, 5 as cost, false as roaming")
    from switchyard.schemas import TRAFFIC_SCHEMA

    for year in (2052, 2025, 2025):
        row = spark.sql(f"select {columns.format(f'{year}-06-01 10:30:00')}").withColumn("t", F.col("t").cast("timestamp_ntz"))
        row.toDF(*TRAFFIC_SCHEMA.names).write.mode("append").parquet(f"{scratch}/traffic")
        start_city_hourly(spark, f"{scratch}/traffic", f"{scratch}/log", f"{scratch}/checkpoint").awaitTermination()
    assert sorted((row.window_start.year, row.records, row.voice_minutes, row.revenue)
                  for row in city_hourly(spark, f"{scratch}/log").collect()) == [(2025, 2, 2.0, 10), (2052, 1, 1.0, 5)]


def test_days_exactly_at_the_cost_limit_are_not_flagged(spark):
    # of ten days, nine free and one paid, the paid one lies exactly at mean + 3 deviations
    rows = spark.range(360).selectExpr("id as caller_msisdn", "explode(sequence(1, 10)) as d").selectExpr(
        "caller_msisdn", "make_timestamp_ntz(2025, 6, d, 1, 0, 0) as timestamp",
        "cast(if(d = 4, 7 * caller_msisdn + 1, 0) as int) as cost")
    assert cost_outlier_days(rows).count() == 0
    one_more = rows.unionByName(rows.selectExpr("caller_msisdn", "timestamp + interval 20 days as timestamp", "0 as cost"))
    assert cost_outlier_days(one_more).count() == 360
