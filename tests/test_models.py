"""Graph jobs against brute force; usage models by assignment and held-out anomalies."""

from __future__ import annotations

import datetime as dt

import numpy as np

from switchyard.plans import contact_graph as cg
from switchyard.sources.tables import read_table


def _graph(traffic):
    rows = [r for r in traffic.collect() if r.event_type in ("voice", "sms")]
    verts = sorted({r.caller_msisdn for r in rows} | {r.callee_msisdn for r in rows if r.callee_msisdn is not None})
    edges = {(r.caller_msisdn, r.callee_msisdn) for r in rows if r.callee_msisdn is not None}
    return verts, edges


def test_components_match_union_find(spark, odd_dir):
    traffic = read_table(spark, odd_dir, "sub_traffic")
    verts, edges = _graph(traffic)
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    sizes = {}
    for v in verts:
        sizes[find(v)] = sizes.get(find(v), 0) + 1
    got = {r.msisdn: (r.component, r.component_size) for r in cg.call_graph_components_report(spark, odd_dir).collect()}
    assert got == {v: (find(v), sizes[find(v)]) for v in verts}


def test_pagerank_matches_dense_iteration(spark, odd_dir):
    traffic = read_table(spark, odd_dir, "sub_traffic")
    verts, edges = _graph(traffic)
    idx = {v: i for i, v in enumerate(verts)}
    links = [(idx[a], idx[b]) for a, b in edges if a != b]
    n = len(verts)
    out = np.zeros(n)
    for a, _ in links:
        out[a] += 1
    src = np.array([a for a, _ in links])
    dst = np.array([b for _, b in links])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / out[src])
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    got = {row.msisdn: row.rank for row in cg.subscriber_pagerank_report(spark, odd_dir).collect()}
    assert len(got) == n
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in verts) < 1e-3


def test_pagerank_rounds_leave_out_numbers_that_call_nobody(spark, monkeypatch):
    written, write = [], cg.Staging.write

    def counted(self, df):
        table = write(self, df)
        written.append(table.count())
        return table
    monkeypatch.setattr(cg.Staging, "write", counted)
    edges = [(1, 2), (2, 1), *((1, v) for v in range(3, 103))]
    ranks = cg.pagerank(spark.range(1, 103).toDF("v"), spark.createDataFrame(edges, "src long, dst long"))
    assert abs(sum(row["rank"] for row in ranks.collect()) - 1) < 1e-9
    assert len(written) > 5 and sum(rows > 2 for rows in written) == 2  # the links and the result
