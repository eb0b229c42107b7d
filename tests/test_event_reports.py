"""Event reports against plain-Python computations over the parsed events."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from switchyard.plans import event_reports as er
from switchyard.plans.profiles import typed_profiles
from switchyard.sources.tables import read_table
from test_events import _brute


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def parsed(spark, folder):
    typed, _, _ = _brute(read_table(spark, folder, "event_files").toPandas())
    return typed


def _d(details, key):
    return details.get(key) if isinstance(details, dict) else None


def test_daily_active_users(spark, folder, parsed):
    first = {}
    active = defaultdict(set)
    for u, _, t, _ in parsed:
        if u is not None:
            active[t.date()].add(u)
            first[u] = min(first.get(u, t.date()), t.date())
    want = {day: (len(us), sum(1 for u in us if first[u] == day)) for day, us in active.items()}
    got = {r.event_date: (r.active_users, r.new_users) for r in er.daily_active_users_report(spark, folder).collect()}
    assert got == want
    approx = {r.event_date: r.users_estimate for r in er.daily_active_users_approx_report(spark, folder).collect()}
    for day, (n, _) in want.items():
        assert abs(approx[day] - n) <= 0.02 * n


def test_sessions_and_purchase_latency(spark, folder, parsed):
    by_user = defaultdict(list)
    for user, kind, time, details in parsed:
        if user is not None:
            by_user[user].append((time, kind, _d(details, "item_id")))
    sessions, latencies = Counter(), Counter()
    for user, rows in by_user.items():
        rows.sort(key=lambda row: row[0])
        open_session = None
        for time, kind, item in rows:
            if open_session is None or (time - open_session[1]).total_seconds() > 1800:
                if open_session:
                    sessions[(user, *open_session)] += 1
                open_session = [time, time, 0, 0]
            open_session[1:] = [time, open_session[2] + 1, open_session[3] + (kind == "purchase")]
            if kind == "purchase":
                views = [t for t, k, _ in rows if k == "page_view" and t <= time]
                latencies[(user, time, item, int((time - max(views)).total_seconds()) if views else None)] += 1
        sessions[(user, *open_session)] += 1
    assert Counter(map(tuple, er.user_sessions_report(spark, folder).collect())) == sessions
    assert Counter(map(tuple, er.purchase_latency_report(spark, folder).collect())) == latencies


def test_top_items_per_currency(spark, folder, parsed):
    revenue = defaultdict(int)
    for _, kind, _, d in parsed:
        if kind == "purchase" and None not in (_d(d, "item_id"), _d(d, "price"), _d(d, "quantity")):
            revenue[(_d(d, "currency"), _d(d, "item_id"))] += d["price"] * d["quantity"]
    want = {}
    for (cur, item), rev in revenue.items():
        rank = 1 + sum(1 for (c2, _), r2 in revenue.items() if c2 == cur and r2 > rev)
        if rank <= 10:
            want[(cur, item)] = (rev, rank)
    got = {(r.currency, r.item_id): (r.revenue, r.rank) for r in er.top_items_by_revenue_report(spark, folder).collect()}
    assert got == want


def test_search_terms(spark, folder, parsed):
    counts = Counter()
    for _, kind, _, d in parsed:
        raw = _d(d, "filter_param")
        if kind == "search" and isinstance(raw, str):
            term = re.sub(r"\s+", " ", raw.strip()).lower()
            if term:
                counts[term] += 1
    want = {t: (n, 1 + sum(1 for m in counts.values() if m > n)) for t, n in counts.items()}
    want = {t: v for t, v in want.items() if v[1] <= 10}
    got = {r.term: (r.searches, r.rank) for r in er.search_terms_top_report(spark, folder).collect()}
    assert got == want


def test_cart_conversion_and_unmatched_users(spark, folder, parsed):
    carts, buys = defaultdict(set), defaultdict(set)
    for u, kind, _, d in parsed:
        item = _d(d, "item_id")
        if u is None or item is None:
            continue
        if kind == "add_to_cart":
            carts[item].add(u)
        elif kind == "purchase":
            buys[item].add(u)
    want = {i: (len(carts[i]), len(buys[i]), len(carts[i] & buys[i])) for i in set(carts) | set(buys)}
    got = {r.item_id: (r.carters, r.buyers, r.converted)
           for r in er.cart_to_purchase_conversion_report(spark, folder).collect()}
    assert got == want

    known = {r.user_id for r in typed_profiles(read_table(spark, folder, "profile_lines")).collect()
             if r.user_id is not None}
    unmatched = Counter(u for u, _, _, _ in parsed if u not in known)
    got = {r.user_id: r.events for r in er.events_unmatched_users_report(spark, folder).collect()}
    assert got == dict(unmatched)

    coverage = defaultdict(lambda: [0, 0])
    for u, _, t, _ in parsed:
        if u is not None:
            coverage[t.date()][0] += 1
            coverage[t.date()][1] += u in known
    got = {r.event_date: (r.events, r.with_profile) for r in er.profile_coverage_daily_report(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in coverage.items()}


def test_dedup_copies(spark, folder, parsed):
    keys = set()
    for _, _, _, d in parsed:
        if isinstance(d, dict):
            keys |= set(d)
    want = Counter((u, k, t, json.dumps({x: d.get(x) for x in sorted(keys)}, sort_keys=True)
                    if isinstance(d, dict) else None) for u, k, t, d in parsed)
    got = Counter()
    for r in er.events_dedup_report(spark, folder).collect():
        raw = json.dumps(json.loads(r.details_raw), sort_keys=True) if r.details_raw else None
        got[(r.user_id, r.event_type, r.timestamp, raw)] += r.copies
    assert got == want
