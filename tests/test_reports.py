"""Reports and identity analysis against plain-Python versions of the same rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

import brute
from plain_data import parsed
from recordloom import jobs
from recordloom.plans import identity, reports
from recordloom.sources.landing import Landing

ID = brute.IDENTITY


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def setup(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, Landing(spark, root).sources, parsed(root)


def test_net_spend_and_spend_b(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    net = brute.net_a(a_t)
    got = {r.custid: (r.purchases, r.returns, r.net) for r in jobs.net_spend_a(spark, root).collect()}
    assert got == net
    got_b = {r.custid: (r.sum_b, r.lines) for r in jobs.spend_b(spark, root).collect()}
    assert got_b == brute.spend_b(b_t)


def test_orphans_and_customers_without_spend(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    want = Counter()
    amounts = defaultdict(int)
    for system, trans, cust in (("A", a_t, a_c), ("B", b_t, b_c)):
        known = {r["custid"] for r in cust}
        for r in trans:
            if r["custid"] is None or r["custid"] not in known:
                want[(system, r["custid"])] += 1
                amounts[(system, r["custid"])] += brute.amount(r) or 0
    got = {(r.system, r.custid): (r.lines, r.amount) for r in reports.orphan_transactions(src).collect()}
    assert got == {k: (n, amounts[k]) for k, n in want.items()}
    net, tot = brute.net_a(a_t), brute.spend_b(b_t)
    want_ws = sorted([("A", r["file"], r["line_no"]) for r in a_c if r["custid"] not in net]
                     + [("B", r["file"], r["line_no"]) for r in b_c if r["custid"] not in tot])
    got_ws = sorted((r.system, r.file, r.line_no) for r in reports.customers_without_spend(src).collect())
    assert got_ws == want_ws


def _a_date(s):
    try:
        return dt.date(2000 + int(s[:2]), int(s[2:4]), int(s[4:6])) if len(s) == 6 and s.isdigit() else None
    except ValueError:
        return None


def _b_date(s):
    try:
        return dt.date.fromisoformat(s) if s and len(s) == 10 else None
    except ValueError:
        return None


def test_late_arrivals_and_monthly_spend(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    late, monthly = set(), defaultdict(lambda: [0, 0])
    for system, trans, parse in (("A", a_t, _a_date), ("B", b_t, _b_date)):
        for r in trans:
            d = parse(r["transdate"])
            if d is None:
                continue
            days = (r["arrived_at"].date() - d).days
            if days > 14:
                late.add((system, r["file"], r["line_no"], days))
            if system == "B" or r["transtype"] in ("PUR", "RET"):
                m = monthly[(system, d.replace(day=1))]
                a = brute.amount(r) or 0
                m[0] += -a if system == "A" and r["transtype"] == "RET" else a
                m[1] += 1
    got = {(r.system, r.file, r.line_no, r.days_late) for r in reports.late_arrivals(src).collect()}
    assert got == late
    got_m = {(r.system, r.month): [r.amount, r.lines] for r in reports.monthly_spend_by_system(src).collect()}
    assert got_m == dict(monthly)


def test_hot_customers_and_top_products(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    got = {(r.system, r.rank): (r.custid, r.lines) for r in reports.hot_customers(src).collect()}
    for system, trans in (("A", a_t), ("B", b_t)):
        counts = Counter(r["custid"] for r in trans if r["custid"] is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (cid, n) in enumerate(ranked, 1):
            assert got[(system, i)] == (cid, n)
    amounts = defaultdict(int)
    for r in a_t:
        if r["transtype"] == "PUR":
            amounts[r["prodid"]] += brute.amount(r) or 0
    for r in b_t:
        amounts[r["prodid"]] += brute.amount(r) or 0
    want = sorted(amounts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got_p = [(r.prodid, r.amount) for r in reports.top_products(src).orderBy("rank").collect()]
    assert got_p == want


def test_type_mix_returns_and_bands(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    mix = defaultdict(lambda: [0, 0, set(), 0])
    reasons = defaultdict(lambda: [0, 0, 0])
    for r in a_t:
        m = mix[r["transtype"]]
        m[0] += 1
        m[1] += brute.amount(r) or 0
        if r["custid"] is not None:
            m[2].add(r["custid"])
        else:
            m[3] += 1
        if r["transtype"] == "RET":
            x = reasons[r["reason"]]
            x[0] += 1
            x[1] += brute.amount(r) or 0
            x[2] += r["returnid"] != ""
    got = {r.transtype: (r.lines, r.amount, r.customers, r.null_custid_lines)
           for r in reports.transaction_type_mix(src.a_transactions).collect()}
    assert got == {k: (v[0], v[1], len(v[2]), v[3]) for k, v in mix.items()}
    got_r = {r.reason: [r.returns, r.amount, r.with_returnid] for r in reports.return_reasons(src.a_transactions).collect()}
    assert got_r == dict(reasons)
    bands = Counter((None if r["est_income"] is None else r["est_income"] // 10000 * 10000, r["own_or_rent"]) for r in c)
    got_b = {(r.band, r.own_or_rent): r.records for r in reports.income_bands(src.c_info).collect()}
    assert got_b == dict(bands)


def _records(a_c, b_c, c):
    return ([("A", r["custid"], r) for r in a_c] + [("B", r["custid"], r) for r in b_c]
            + [("C", r["id"], r) for r in c])


def test_system_overlap_and_ambiguity(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    seen = defaultdict(set)
    ids = defaultdict(set)
    recs = Counter()
    for system, i, r in _records(a_c, b_c, c):
        k = brute.key(r)
        if k is None:
            continue
        seen[k].add(system)
        ids[(system, k)].add(i)
        recs[(system, k)] += 1
    want = Counter(("A" in s, "B" in s, "C" in s) for s in seen.values())
    got = {(r.in_a, r.in_b, r.in_c): r.identities for r in identity.system_overlap(src).collect()}
    assert got == dict(want)
    want_amb = {(s, *k): (len(v), recs[(s, k)]) for (s, k), v in ids.items() if len(v) >= 2}
    got_amb = {(r.system, *[r[c] for c in ID]): (r.ids, r.records) for r in identity.ambiguous_identities(src).collect()}
    assert got_amb == want_amb


def test_identity_clusters_match_union_find(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for system, i, r in _records(a_c, b_c, c):
        find((system, i))
        k = brute.key(r)
        if k is not None:
            by_key[k].append((system, i))
    for nodes in by_key.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {(r.system, r.id): ((r.cluster_system, r.cluster_id), r.cluster_size)
           for r in identity.identity_clusters(src).collect()}
    assert got == want


def test_mismatch_reports(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    widths = {"fname": 20, "lname": 25, "street_address": 90, "district": 30, "voivodship": 20}
    want_pad = Counter()
    b_by = defaultdict(list)
    for b in b_c:
        if any(b[f] is None for f in ID):
            continue
        t = {f: b[f].strip() for f in ID}
        t["postcode"] = brute.pad(t["postcode"])
        b_by[tuple(t[f] for f in ID)].append((b, t))
    for a in a_c:
        for b, t in b_by.get(tuple(a[f] for f in ID), []):
            if any(b[f] != t[f] for f in ID):
                want_pad[(a["custid"], b["custid"], tuple(f for f in ID if b[f] != t[f]))] += 1
    got_pad = Counter((r.a_custid, r.b_custid, tuple(r.fields)) for r in identity.padding_mismatches(src).collect())
    assert got_pad == want_pad
    want_tr = Counter()
    c_by = defaultdict(list)
    for r in c:
        cut = {f: (r[f][:widths[f]].rstrip() if f in widths else r[f]) for f in ID}
        c_by[tuple(cut[f] for f in ID)].append(r)
    for a in a_c:
        for r in c_by.get(tuple(a[f] for f in ID), []):
            if any(r[f] != a[f] for f in ID):
                want_tr[(a["custid"], r["id"], tuple(f for f in ID if f in widths and len(r[f]) > widths[f]))] += 1
    got_tr = Counter((r.a_custid, r.c_id, tuple(r.fields)) for r in identity.truncation_mismatches(src).collect())
    assert got_tr == want_tr


def test_duplicates_and_blanks(spark, setup):
    root, src, (a_c, a_t, b_c, b_t, c) = setup
    meta = {"file", "line_no", "offset", "arrived_at"}
    groups = defaultdict(list)
    for system, i, r in _records(a_c, b_c, c):
        groups[(system, i)].append(tuple(sorted((k, str(v)) for k, v in r.items() if k not in meta)))
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.system, r.id): (r.records, r.variants) for r in identity.duplicate_ids(src).collect()}
    assert got == want
    want_bl = {}
    for system, i, r in _records(a_c, b_c, c):
        blank = [f for f in ID if r[f] in (None, "")]
        if blank:
            want_bl[(system, r["file"], r.get("line_no", r.get("offset")))] = blank
    got_bl = {(r.system, r.file, r.position): list(r.blank_fields) for r in identity.blank_identity_records(src).collect()}
    assert got_bl == want_bl
