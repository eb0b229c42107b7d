"""More event reports against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from switchyard.plans import event_reports as er
from switchyard.plans import events as ev
from switchyard.plans.profiles import typed_profiles
from switchyard.sources.tables import read_table
from test_events import _brute


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def files(spark, folder):
    return read_table(spark, folder, "event_files")


def _elements(pdf):
    """(file_name, received_at, element) for every element of array bodies."""
    for f in pdf.itertuples():
        try:
            arr = json.loads(f.body)
        except ValueError:
            continue
        if isinstance(arr, list):
            for e in arr:
                yield f.file_name, f.received_at, e


def _d(details, key):
    return details.get(key) if isinstance(details, dict) else None


def test_late_arrivals(spark, files):
    pdf = files.toPandas()
    typed, _, _ = _brute(pdf)
    want = Counter()
    received = {}
    for f in pdf.itertuples():
        try:
            arr = json.loads(f.body)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        day = dt.datetime.strptime(re.search(r"user_events_([0-9]{8})", f.file_name).group(1), "%Y%m%d").date()
        received[f.file_name] = f.received_at.to_pydatetime()
        one = _brute(pdf[pdf.file_name == f.file_name])[0]
        for _, _, t, _ in one:
            late = (day - t.date()).days
            if late >= 1:
                want[(f.file_name, late)] += 1
    got = {(r.file_name, r.days_late): (r.events, r.received_at) for r in ev.late_arrivals(files).collect()}
    assert got == {k: (n, received[k[0]]) for k, n in want.items()}


def test_detail_keys_and_type_variants(spark, files):
    keys, variants, counts = Counter(), defaultdict(set), Counter()
    for _, _, e in _elements(files.toPandas()):
        if not isinstance(e, dict):
            continue
        kind = e.get("event_type")
        if isinstance(e.get("details"), dict):
            for k in e["details"]:
                keys[(kind if isinstance(kind, str) else None if kind is None else str(kind), k)] += 1
        if isinstance(kind, str):
            key = kind.strip().lower()
            variants[key].add(kind)
            counts[key] += 1
    got = {(r.event_type, r.detail_key): r.events for r in er.detail_key_inventory(ev.parse_elements(files)).collect()}
    assert got == dict(keys)
    got = {r.type_key: (r.variants, r.events) for r in er.event_type_variants(ev.parse_elements(files)).collect()}
    assert got == {k: (len(variants[k]), counts[k]) for k in counts}


def test_daily_shapes(spark, files):
    typed, _, _ = _brute(files.toPandas())
    events = ev.events_with_details(files, keys=[])
    # daily type counts
    rows, users = Counter(), defaultdict(set)
    for u, k, t, _ in typed:
        rows[(t.date(), k)] += 1
        if u is not None:
            users[(t.date(), k)].add(u)
    got = {(r.event_date, r.event_type): (r.events, r.users) for r in er.daily_type_counts(events).collect()}
    assert got == {key: (n, len(users[key])) for key, n in rows.items()}
    # funnel
    sets = defaultdict(lambda: defaultdict(set))
    for u, k, t, _ in typed:
        if u is not None:
            sets[t.date()][k].add(u)
    got = {r.event_date: tuple(r)[1:] for r in er.purchase_funnel(events).collect()}
    assert got == {day: (len(s["page_view"]), len(s["button_click"]), len(s["add_to_cart"]),
                         len(s["purchase"]), len(s["page_view"] & s["purchase"])) for day, s in sets.items()}
    # session lengths
    closes = defaultdict(list)
    for _, k, t, d in typed:
        ms = _d(d, "duration_session_ms")
        if k == "app_close" and ms is not None:
            closes[t.date()].append(ms / 1000.0)
    got = {r.event_date: (r.closes, round(r.avg_session_seconds, 6), r.max_session_seconds)
           for r in er.session_length_stats(events).collect()}
    assert got == {day: (len(v), round(sum(v) / len(v), 6), max(v)) for day, v in closes.items()}


def test_pages_and_clicks(spark, files):
    typed, _, _ = _brute(files.toPandas())
    events = ev.events_with_details(files, keys=[])
    views, viewers, clicks = Counter(), defaultdict(set), Counter()
    for u, k, _, d in typed:
        url = _d(d, "page_url")
        if url is None:
            continue
        if k == "page_view":
            views[url] += 1
            if u is not None:
                viewers[url].add(u)
        elif k == "button_click":
            clicks[url] += 1
    want = {}
    for url, n in views.items():
        rank = 1 + sum(1 for m in views.values() if m > n)
        if rank <= 10:
            want[url] = (n, len(viewers[url]), rank)
    got = {r.page_url: (r.views, r.viewers, r.rank) for r in er.top_pages_by_views(events).collect()}
    assert got == want
    got = {r.page_url: (r.views, r.clicks, r.click_through) for r in er.button_click_through(events).collect()}
    assert got == {u: (views[u], clicks[u], clicks[u] / views[u] if views[u] else None)
                   for u in set(views) | set(clicks)}


def test_user_summary_and_quantiles(spark, files):
    typed, _, _ = _brute(files.toPandas())
    events = ev.events_with_details(files, keys=[])
    per_user = defaultdict(list)
    for u, k, t, _ in typed:
        if u is not None:
            per_user[u].append((k, t))
    got = {r.user_id: tuple(r)[1:] for r in er.user_activity_summary(events).collect()}
    assert got == {u: (len(v), min(t for _, t in v), max(t for _, t in v), len({t.date() for _, t in v}),
                       sum(1 for k, _ in v if k == "purchase"), len({k for k, _ in v})) for u, v in per_user.items()}
    daily = defaultdict(Counter)
    for u, _, t, _ in typed:
        if u is not None:
            daily[t.date()][u] += 1
    for r in er.events_per_user_quantiles(events).collect():
        counts = sorted(daily[r.event_date].values())
        n = len(counts)
        assert r.users == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = counts.index(int(v)), n - 1 - counts[::-1].index(int(v))
            assert first - 0.001 * n - 1 <= q * n <= last + 1 + 0.001 * n


def test_reports_over_enriched_rows(spark, folder, files):
    typed, _, _ = _brute(files.toPandas())
    profiles = [tuple(r) for r in typed_profiles(read_table(spark, folder, "profile_lines")).collect()]
    by_user = defaultdict(list)
    for p in profiles:
        if p[0] is not None:
            by_user[p[0]].append(p)
    rows = []
    for u, k, t, d in typed:
        for p in (by_user.get(u) or [(None, None, None, None)]):
            rows.append((u, k, t, d, p[3], p[2]))
    loc_events, loc_users, revenue, purchases, cohort = Counter(), defaultdict(set), Counter(), Counter(), defaultdict(set)
    for u, k, t, d, loc, reg in rows:
        loc_events[(t.date(), loc)] += 1
        if u is not None:
            loc_users[(t.date(), loc)].add(u)
        if k == "purchase":
            key = (t.date(), loc, _d(d, "currency"))
            purchases[key] += 1
            if _d(d, "price") is not None and _d(d, "quantity") is not None:
                revenue[key] += d["price"] * d["quantity"]
        if u is not None and reg is not None:
            cohort[(reg.replace(day=1), t.date())].add(u)
    enriched = er._enriched(spark, folder)
    got = {(r.event_date, r.location): (r.events, r.users) for r in er.location_daily_activity(enriched).collect()}
    assert got == {key: (n, len(loc_users[key])) for key, n in loc_events.items()}
    got = {(r.event_date, r.location, r.currency): (r.purchases, r.revenue)
           for r in er.purchase_revenue_by_location(enriched).collect()}
    assert got == {key: (n, revenue[key]) for key, n in purchases.items()}
    got = {(r.cohort_month, r.event_date): r.active_users for r in er.registration_cohort_activity(enriched).collect()}
    assert got == {key: len(v) for key, v in cohort.items()}


def test_hourly_counts(spark, files):
    typed, _, _ = _brute(files.toPandas())
    rows, users = Counter(), defaultdict(set)
    for u, k, t, _ in typed:
        key = (t.replace(minute=0, second=0), k)
        rows[key] += 1
        if u is not None:
            users[key].add(u)
    got = {(r.window_start, r.event_type): (r.events, r.users)
           for r in er.hourly_type_counts(ev.flatten_events(files)).collect()}
    assert got == {key: (n, len(users[key])) for key, n in rows.items()}
