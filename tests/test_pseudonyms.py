"""Tokens link records, hide numbers and keep their secret."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
from collections import Counter

from switchyard.plans import pseudonyms
from switchyard.schemas import TRAFFIC_COLUMNS
from switchyard.sources.tables import read_table

SECRET = "made-up-secret-of-the-test"

EXPORT = """
import sys
from switchyard.plans.pseudonyms import traffic_pseudonymised_job
from switchyard.session import build_session
folder, data_dir = sys.argv[1:]
spark = build_session(master="local[2]", conf={"spark.eventLog.enabled": "true", "spark.eventLog.dir": folder,
                                               "spark.checkpoint.dir": folder + "/tables"})
table = traffic_pseudonymised_job(spark, data_dir)
table.explain("extended")
print(table.count())
spark.stop()
"""


def test_tokens_stand_for_numbers(spark, odd_dir):
    traffic = read_table(spark, odd_dir, "sub_traffic")
    rows = traffic.collect()
    got = pseudonyms.pseudonymise(traffic, SECRET)
    assert got.columns == [name.replace("msisdn", "token") for name in TRAFFIC_COLUMNS]
    number_of: dict = {}
    token = pseudonyms.token_function(SECRET)
    for name in ("caller_msisdn", "callee_msisdn"):
        for row in traffic.select(name, token(name).alias("token")).distinct().collect():
            assert (row[0] is None) == (row.token is None)
            assert number_of.setdefault(row.token, row[0]) == row[0]
    assert len(set(number_of.values())) == len(number_of)
    back = [(row[0], number_of[row[1]], number_of[row[2]], *row[3:]) for row in got.collect()]
    assert Counter(map(repr, back)) == Counter(map(repr, map(tuple, rows)))
    other = {row[0] for row in pseudonyms.pseudonymise(traffic, SECRET + "x").select("caller_token").collect()}
    assert not other & set(number_of)


def test_secret_is_in_no_plan_log_or_table(data_dir, tmp_path):
    env = os.environ | {pseudonyms.SECRET_VARIABLE: SECRET,
                        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    run = subprocess.run([sys.executable, "-c", EXPORT, str(tmp_path), data_dir], env=env, capture_output=True, timeout=300)
    assert run.returncode == 0 and b"caller_token" in run.stdout, run.stderr[-2_000:]
    written = [path for path in glob.glob(f"{tmp_path}/**", recursive=True) if os.path.isfile(path)]
    assert any("tables" not in path and os.path.getsize(path) > 10_000 for path in written)
    texts = [run.stdout, run.stderr, *(open(path, "rb").read() for path in written)]
    assert not any(SECRET.encode() in text for text in texts)
