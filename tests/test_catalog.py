"""Tables that change in one step, and the jobs that rewrite them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchyard.plans import cdr_load
from switchyard.plans.cdr_load import (accepted_records, classify_lines, compare_resends, line_outcomes,
                                       merge_new_records, reject_summary)
from switchyard.plans.traffic_analytics import dedup_table
from switchyard.session import table_name
from switchyard.sinks.catalog import add_rows, catalog_table, replace_rows
from switchyard.sources.tables import read_table


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_a_failed_replacement_changes_nothing(spark, scratch):
    table, numbers = table_name(scratch), spark.range(5)
    assert catalog_table(spark, table, numbers.schema).count() == 0
    replace_rows(numbers, table, scratch)
    add_rows(spark.range(5, 7), table)
    with pytest.raises(Exception, match="stopped"):
        replace_rows(spark.range(9).where(F.raise_error(F.lit("stopped")).isNull()), table, scratch)
    assert _rows(catalog_table(spark, table, numbers.schema)) == _rows(spark.range(7))
    replace_rows(catalog_table(spark, table, numbers.schema).where("id > 4"), table, scratch)
    assert _rows(catalog_table(spark, table, numbers.schema)) == _rows(spark.range(5, 7))


def test_dedup_replaces_the_table(spark, odd_dir, scratch):
    traffic, table = read_table(spark, odd_dir, "sub_traffic"), table_name(scratch)
    replace_rows(traffic, table, scratch)
    assert _rows(dedup_table(spark, table, scratch)) == Counter(set(_rows(traffic)))


def test_merge_inserts_new_records_once(spark, data_dir, scratch):
    lines, table = read_table(spark, data_dir, "cdr_lines"), table_name(scratch)
    candidates = accepted_records(classify_lines(lines))
    known = read_table(spark, data_dir, "sub_traffic").union(candidates.limit(40))
    replace_rows(known, table, scratch)
    held, want = _rows(known), set(_rows(candidates)) - set(_rows(known))
    assert _rows(merge_new_records(spark, lines, table)) == Counter(want)
    assert merge_new_records(spark, lines, table).count() == 0
    assert _rows(spark.table(table)) == held + Counter(want)


def test_reject_summary_counts_every_line(spark, odd_dir):
    lines = read_table(spark, odd_dir, "cdr_lines")
    want = Counter((r.file_name, r.outcome, r.reason) for r in line_outcomes(lines).collect())
    assert {tuple(r)[:3]: r.lines for r in reject_summary(lines).collect()} == want


def test_resends_are_compared_line_by_line(spark):
    # file contents made up for the test; one resend was itself sent again
    files = {"a.csv": ["h", "1", "2", "2", ""], "a_resend.csv": ["H", "2\r", "1", "2\r\r"], "a_resend_resend.csv": ["h", "2", "3"],
             "b_resend.csv": ["h", "1"], "c.csv": ["h", "1"], "d.csv": ["h"], "d_resend.csv": ["h", ""]}
    rows = [(name, number, line) for name, lines in files.items() for number, line in enumerate(lines, 1)]
    got = compare_resends(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    assert sorted(map(tuple, got)) == [
        ("a_resend.csv", "a.csv", 3, 3, 3, True), ("a_resend_resend.csv", "a_resend.csv", 3, 2, 1, False),
        ("d_resend.csv", "d.csv", 0, 0, 0, True)]


def test_a_merge_applies_the_rules_once_per_line(spark, data_dir, scratch, monkeypatch):
    plans, write = [], cdr_load.Staging.write

    def noted(self, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, df)
    monkeypatch.setattr(cdr_load.Staging, "write", noted)
    table = table_name(scratch)
    replace_rows(read_table(spark, data_dir, "sub_traffic"), table, scratch)
    merge_new_records(spark, read_table(spark, data_dir, "cdr_lines"), table)
    steps = [step for plan in plans for step in plan.splitlines() if "bad_event_type" in step]
    assert steps and not any("Filter" in step for step in steps)
