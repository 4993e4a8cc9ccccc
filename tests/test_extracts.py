"""Changes, versions and people over the extracts, against plain-Python versions of the same rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from plain_data import parsed
from recordloom import jobs
from recordloom.plans import extracts
from recordloom.plans.consolidation import Thresholds
from recordloom.plans.people import golden_customers
from recordloom.sources.landing import Landing, Sources

ID = brute.IDENTITY
TABLES = {"A": ("a_customer_extracts", "a_cust"), "B": ("b_customer_extracts", "b_cust"), "C": ("c_info_extracts", None)}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _extract_rows(root, system):
    """Valid records with their extract date, and all extract dates of the system."""
    table, kind = TABLES[system]
    rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    dates = {r["file"]: r["extract_date"] for r in rows}
    valid = brute.parse_c(rows)[0] if kind is None else brute.parse_lines(rows, kind)[0]
    return [dict(r, id=r.get("custid", r.get("id")), day=dates[r["file"]]) for r in valid], sorted(set(dates.values()))


def _standing(root, system):
    rows, dates = _extract_rows(root, system)
    last = {}
    for r in sorted(rows, key=lambda r: (r["file"], r.get("line_no", r.get("offset")))):
        last[(r["id"], r["day"])] = r
    by_id = defaultdict(list)
    for (i, _), r in sorted(last.items(), key=lambda kv: kv[0]):
        by_id[i].append(r)
    return by_id, dates


def _identity(r):
    return tuple(r[c] for c in ID)


def _history(root, system):
    out = {}
    for i, rows in _standing(root, system)[0].items():
        versions = []
        for r in rows:
            if versions and versions[-1][0] == _identity(r):
                versions[-1][2] = r["day"]
            else:
                versions.append([_identity(r), r["arrived_at"], r["day"]])
        out[i] = versions
    return out


def test_extract_changes(spark, root):
    want = set()
    for system in TABLES:
        by_id, dates = _standing(root, system)
        for i, rows in by_id.items():
            for a, b in zip(rows, rows[1:]):
                if dates.index(b["day"]) == dates.index(a["day"]) + 1 and _identity(a) != _identity(b):
                    diff = [c for c in ID if a[c] != b[c]]
                    want.add((system, i, a["day"], b["day"], tuple(diff), tuple(a[c] for c in diff), tuple(b[c] for c in diff)))
    rows = jobs.extract_changes(spark, root).collect()
    got = {(r.system, r.id, r.previous_date, r.extract_date, tuple(r.changed), tuple(r.old_values), tuple(r.new_values)) for r in rows}
    assert got == want and len(rows) == len(want) > 0


def test_customer_history(spark, root):
    want = {}
    for system in TABLES:
        for i, versions in _history(root, system).items():
            for n, (identity, since, seen) in enumerate(versions, 1):
                until = versions[n][1] if n < len(versions) else None
                want[(system, i, n)] = (*identity, since, until, seen)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.customer_history(spark, root).collect()}
    assert got == want


def _day(system, text):
    try:
        if system == "A":
            return dt.datetime.strptime("20" + text, "%Y%m%d").date() if len(text) == 6 and text.isdigit() else None
        return dt.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def test_spend_by_residence(spark, root):
    _, a_t, _, b_t, _ = parsed(root)
    want = defaultdict(lambda: [0, 0, set()])
    for system, lines in (("A", a_t), ("B", b_t)):
        history = _history(root, system)
        for r in lines:
            day = _day(system, r["transdate"])
            if day is None or (system == "A" and r["transtype"] not in ("PUR", "RET")):
                continue
            versions = history.get(r["custid"], [])
            known = [v for v in versions if v[1].date() <= day] or versions[:1]
            home = known[-1][0][ID.index("voivodship")] if known else None
            total = want[(system, day.replace(day=1), home)]
            amount = brute.amount(r) or 0
            total[0] += -amount if system == "A" and r["transtype"] == "RET" else amount
            total[1] += 1
            total[2] |= {r["custid"]} - {None}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.spend_by_residence(spark, root).collect()}
    assert got == {k: (a, n, len(c)) for k, (a, n, c) in want.items()}


def _consolidated_as_of(root, day):
    records = []
    for system in TABLES:
        rows, dates = _extract_rows(root, system)
        latest = max((d for d in dates if d <= day), default=None)
        records.append([r for r in rows if r["day"] == latest])
    _, a_t, _, b_t, _ = parsed(root)
    a_t, b_t = ([r for r in t if r["arrived_at"].date() <= day] for t in (a_t, b_t))
    rows = brute.consolidate(records[0], a_t, records[1], b_t, records[2])
    columns = ["id", "source", *ID, "preferred", "est_income", "own_or_rent", "purchases"]
    return Counter(tuple(r[c] for c in columns) for r in rows)


def test_consolidated_delta(spark, root):
    days = sorted({d for s in TABLES for d in _extract_rows(root, s)[1]})
    new, old = _consolidated_as_of(root, days[-1]), _consolidated_as_of(root, days[-2])
    want = {("added", n, *r) for r, n in (new - old).items()} | {("removed", n, *r) for r, n in (old - new).items()}
    got = [tuple(r) for r in jobs.consolidated_delta(spark, root).collect()]
    assert set(got) == want and len(got) == len(want)


def test_first_state_is_all_added(spark, data_dir):
    landing = Landing(spark, os.path.join(data_dir, "sf0.001"))
    day = min(r[0] for r in landing.raw("a_customer_extracts").select("extract_date").distinct().collect())
    changes = extracts.consolidated_delta(landing, day=day)
    assert {r.change for r in changes.select("change").distinct().collect()} <= {"added"}


WIDTHS = {"fname": 20, "lname": 25, "street_address": 90, "district": 30, "voivodship": 20}


def _plain_people(a_c, a_t, b_c, b_t, c):
    records = []
    for system, rows in (("A", a_c), ("B", b_c), ("C", c)):
        for r in rows:
            values = tuple((r[f] or "").strip()[:WIDTHS.get(f, 99)].strip() for f in ID)
            number = r["id"] if system == "C" else r["custid"]
            records.append((system, number, r["file"], r.get("line_no", r.get("offset")), values, r.get("est_income")))
    parent = {(r[0], r[1]): (r[0], r[1]) for r in records}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for r in records:
        if r[4][0] and r[4][1]:
            by_name[r[4][:2]].append(r)
    for same in by_name.values():
        for n, r in enumerate(same):
            for s in same[:n]:
                diff = [(x, y) for x, y in zip(r[4][2:], s[4][2:]) if x != y]
                if not diff or (len(diff) == 1 and "" in diff[0]):
                    a, b = sorted((find(r[:2]), find(s[:2])))
                    parent[b] = a
    people = defaultdict(list)
    for r in records:
        people[find(r[:2])].append(r)
    net, spend = brute.net_a(a_t), brute.spend_b(b_t)
    want = {}
    for rows in people.values():
        ids = {s: sorted({r[1] for r in rows if r[0] == s}) for s in "ABC"}
        best = min(rows, key=lambda r: (r[4].count(""), *r[:4]))
        money = [net[i][2] for i in ids["A"] if i in net] + [spend[i][0] for i in ids["B"] if i in spend]
        income = [r[5] for r in rows if r[5] is not None]
        want[min(r[:2] for r in rows)] = (ids["A"], ids["B"], ids["C"], *best[4], sum(money) if money else None, max(income, default=None))
    return want


def test_golden_customers(spark, root):
    want = _plain_people(*parsed(root))
    rows = jobs.golden_customers(spark, root).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_one_blank_field_links_but_two_different_addresses_do_not(spark):
    # Made-up people for the test.
    def customers(rows):
        columns = "file string, line_no long, custid long, " + ", ".join(f"{c} string" for c in ID)
        return spark.createDataFrame([("f", n, n, *r) for n, r in enumerate(rows)], columns)

    a = customers([("EWA", "LIS", "UL. X 1", "D", "V", "00001"), ("EWA", "LIS", "UL. Y 2", "D", "V", "00001"),
                   ("JAN", "LIS", "UL. X 1", "D", "V", "00001"), ("JAN", "LIS", "UL. Y 2", "D", "V", "00001"),
                   ("", "LIS", "UL. X 1", "D", "V", "00001"), ("", "LIS", "UL. X 1", "D", "V", "00001")])
    b = customers([("EWA ", "LIS", None, "D", "V", "00001"), ("JAN", "LIS", None, None, "V", "00001")])
    c = spark.createDataFrame([], "file string, offset long, id long, est_income long, " + ", ".join(f"{x} string" for x in ID))
    a_t = spark.createDataFrame([], "custid long, transtype string, price long, quantity long")
    found = golden_customers(Sources(a, a_t, b, a_t, c)).collect()
    assert sorted((r.a_custids, r.b_custids) for r in found) == [([], [1]), ([0, 1], [0]), ([2], []), ([3], []), ([4], []), ([5], [])]


def test_written_history_is_the_same_after_a_rerun(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        jobs.write_history(spark, root, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/history").count() == jobs.customer_history(spark, root).count()
    assert set(spark.read.parquet(f"{tmp_path}/history_quarantine").columns) >= {"source", "file", "reason"}


def test_written_delta_is_replaced_and_looks_up_the_earlier_extract(spark, data_dir, tmp_path):
    root, p = os.path.join(data_dir, "sf0.001"), Thresholds(income_threshold=30000)
    newest = jobs.write_consolidated_delta(spark, root, str(tmp_path), p)
    want = sorted(spark.read.parquet(newest).collect(), key=str)
    assert {r.change for r in want} == {"added", "removed"}
    # The same day, without the one before it.
    again = jobs.write_consolidated_delta(spark, root, str(tmp_path), p, day=dt.date(2025, 1, 13))
    assert again == newest and sorted(spark.read.parquet(again).collect(), key=str) == want
