"""Returns, addresses, people and erasure, against plain-Python versions of the same rules."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from landing_builder import c_record, files_df
from plain_data import parsed
from recordloom import jobs
from recordloom.plans import erasure
from recordloom.plans.addresses import ADDRESS_PARTS, address_parts
from recordloom.plans.returns import return_audit
from test_extracts import ID, TABLES, WIDTHS, _extract_rows, _standing


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _compared(r):
    return tuple((r[f] or "").strip()[:WIDTHS.get(f, 99)].strip() for f in ID)


def _plain_audit(lines):
    def cited(r):
        text = (r["returnid"] or "").strip()
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None

    bought, refunded = defaultdict(int), defaultdict(int)
    for r in lines:
        if r["transtype"] == "PUR":
            bought[(r["transid"], r["custid"], r["prodid"])] += brute.amount(r) or 0
        elif r["transtype"] == "RET":
            refunded[(cited(r), r["custid"], r["prodid"])] += brute.amount(r) or 0
    ids, customers = {k[0] for k in bought}, {k[:2] for k in bought if k[1] is not None}
    want = {}
    for r in lines:
        if r["transtype"] != "RET":
            continue
        key = (cited(r), r["custid"], r["prodid"])
        status = ("uncited" if key[0] is None else "unknown" if key[0] not in ids else
                  "other_customer" if key[:2] not in customers else "other_product" if key not in bought else
                  "over_refunded" if refunded[key] > bought[key] else "ok")
        want[(r["file"], r["line_no"])] = (r["transid"], r["custid"], r["returnid"], brute.amount(r) or 0, status)
    return want


def test_return_audit(spark, root):
    rows = jobs.return_audit(spark, root).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == _plain_audit(parsed(root)[1])


def test_each_fault_of_a_return(spark):
    # Made-up lines for the test: two purchases of one customer, then returns.
    columns = ["transtype", "transid", "custid", "prodid", "quantity", "price", "returnid"]
    rows = [("PUR", 1, 7, "P", 2, 10, ""), ("PUR", 2, 7, "", 1, 10, ""), ("RET", 3, 7, "P", 1, 10, "000000001"),
            ("RET", 4, 7, "P", 2, 10, "1"), ("RET", 5, 8, "P", 1, 1, "1"), ("RET", 6, None, "P", 1, 1, "1"),
            ("RET", 7, 7, "Q", 1, 1, "1"), ("RET", 8, 7, "P", 1, 1, "9"), ("RET", 9, 7, "P", 1, 1, "1X"),
            ("RET", 10, 7, "P", 1, 1, ""), ("RET", 11, 7, "", None, 10, "2")]
    schema = "file string, line_no long, transtype string, transid long, custid long, prodid string, quantity long, price long, returnid string"
    lines = spark.createDataFrame([("f", n, *r) for n, r in enumerate(rows)], schema)
    want = _plain_audit([dict(zip(columns, r), file="f", line_no=n) for n, r in enumerate(rows)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in return_audit(lines).collect()}
    assert got == want and {v[-1] for v in got.values()} == {
        "ok", "over_refunded", "other_customer", "other_product", "unknown", "uncited"}


def _plain_parts(address):
    words = address.split()
    kind = words.pop(0) if len(words) > 1 and words[0] in ("UL.", "AL.", "OS.") else None
    at = next((n for n, w in enumerate(words) if n and w[0] in "0123456789"), None)
    if at is None:
        return kind, " ".join(words), None, None
    house, _, flat = words[at].partition("/")
    marked = words[at + 2] if words[at + 1:at + 2] == ["M."] and len(words) > at + 2 else None
    return kind, " ".join(words[:at]), house, flat or marked


def test_address_parts(spark):
    # Made-up addresses for the test.
    texts = ["UL. 3 MAJA 5/7", "UL.", "UL. 5", "3 MAJA", "LIPOWA 12A M. 4", "LIPOWA 12 M.", "OS. LIPOWE 7/ M. 3", "M. 5 6", "AL.  X\t1/2/3 M. 9",
             "LIPOWA", "M. M. 5", "UL. UL. 1 2", "X 1 LOK 2"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", *address_parts("text")).collect()
    assert {r.text: tuple(r)[1:] for r in rows} == {t: _plain_parts(t) for t in texts}


def test_address_directory(spark, root):
    a_c, _, b_c, _, c = parsed(root)
    want = defaultdict(lambda: ({"A": set(), "B": set(), "C": set()}, set()))
    for system, rows in (("A", a_c), ("B", b_c), ("C", c)):
        for r in rows:
            fname, lname, street, district, voivodship, postcode = _compared(r)
            if street:
                ids, people = want[(voivodship, district, postcode, *_plain_parts(street))]
                ids[system].add(r["id"] if system == "C" else r["custid"])
                people.add((fname, lname))
    rows = jobs.address_directory(spark, root).collect()
    assert len(rows) == len(want) and rows[0].__fields__[3:7] == ADDRESS_PARTS
    assert {tuple(r)[:7]: tuple(r)[7:] for r in rows} == {
        k: (*(sorted(ids[s]) for s in "ABC"), len(people)) for k, (ids, people) in want.items()}


def test_address_corrections(spark, root):
    seen, newest = {}, {}
    for system in TABLES:
        by_id, dates = _standing(root, system)
        newest[system] = dates[-1]
        seen |= {(system, i): [(r["day"], _compared(r)) for r in rows] for i, rows in by_id.items()}
    had = defaultdict(set)
    for y, versions in seen.items():
        for _, values in versions:
            had[values].add(y)
    want = defaultdict(lambda: [set(), []])
    for x, versions in seen.items():
        day, latest = versions[-1]
        if day != newest[x[0]] or "" in latest:
            continue
        for y in had[latest]:
            newer = seen[y][-1][1]
            if y[0] != x[0] and newer != latest and "" not in newer and newer not in [v for _, v in versions]:
                found = want[(*x, *newer, tuple(f for f, a, b in zip(ID, latest, newer) if a != b))]
                found[0].add(y[0])
                found[1].append(min(d for d, v in seen[y] if v == newer))
    rows = jobs.address_corrections(spark, root).collect()
    got = {(*tuple(r)[:8], tuple(r.changed)): (r.known_to, r.known_since) for r in rows}
    assert got == {k: (sorted(s), min(d)) for k, (s, d) in want.items()} and len(got) == len(rows) > 0


def _plain_registry(records, until):
    first, holders = {}, defaultdict(list)
    for system, r in records:
        node = (system, r["id"])
        first[node] = min(first.get(node, r["day"]), r["day"])
        if None not in [r[f] for f in ID]:
            holders[tuple(r[f] for f in ID)].append((r["day"], node))
    open_rows, rows = {}, {}
    for day in sorted({r["day"] for _, r in records if r["day"] <= until}):
        person = {n: n for n, d in first.items() if d <= day}

        def find(n):
            while person[n] != n:
                n = person[n]
            return n

        for same in holders.values():
            nodes = [n for d, n in same if d <= day]
            for n in nodes[1:]:
                a, b = sorted((find(nodes[0]), find(n)), key=lambda n: (first[n], n))
                person[b] = a
        for n in person:
            key = find(n)
            if n not in open_rows or open_rows[n][0] != key:
                if n in open_rows:
                    rows[(*n, open_rows[n][1])] = (*open_rows[n][0], day)
                open_rows[n] = (key, day)
    return rows | {(*n, since): (*key, None) for n, (key, since) in open_rows.items()}


def test_person_registry(spark, root):
    records = [(s, r) for s in TABLES for r in _extract_rows(root, s)[0]]
    want = _plain_registry(records, max(r["day"] for _, r in records))
    rows = jobs.person_registry(spark, root).collect()
    got = {(r.system, r.id, r.valid_from): (r.person_system, r.person_id, r.valid_to) for r in rows}
    assert got == want and len(rows) == len(want)
    # The odd rows hold nobody whose ids were first known apart.
    assert any(r.valid_to for r in rows) or root.endswith("odd")


def test_a_newer_extract_extends_the_written_registry(spark, data_dir, tmp_path):
    source, cut = os.path.join(data_dir, "sf0.001"), str(tmp_path / "older")
    for table, _ in TABLES.values():
        archive = spark.read.parquet(f"{source}/{table}.parquet")
        archive.filter("extract_date < '2025-01-01'").write.parquet(f"{cut}/{table}.parquet")

    def written(root):
        return {tuple(r) for r in spark.read.parquet(jobs.write_person_registry(spark, root, str(tmp_path))).collect()}

    old, new = written(cut), written(source)
    assert new == written(source)
    # Rows of the old registry stay; open ones may have ended since.
    assert {r[:5] for r in old} < {r[:5] for r in new} and {r for r in old if r[5]} <= new


def _holdings(root):
    for table, (system, source, number, position) in erasure.HOLDINGS.items():
        rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
        kind = {"a_customer_lines": "a_cust", "b_customer_lines": "b_cust", "a_transaction_lines": "a_trans",
                "b_transaction_lines": "b_trans"}.get(source if "extracts" in table else table)
        valid = brute.parse_c(rows)[0] if kind is None else brute.parse_lines(rows, kind)[0]
        yield table, system, [(r["file"], r[position], r[number]) for r in valid]


def test_erase_departed_customers(spark, root, tmp_path):
    gone = set()
    for system in TABLES:
        rows, dates = _extract_rows(root, system)
        gone |= {(system, r["id"]) for r in rows} - {(system, r["id"]) for r in rows if r["day"] in dates[-2:]}
    want = {(t, f, p, s, i) for t, s, rows in _holdings(root) for f, p, i in rows if (s, i) in gone}
    got = [tuple(r) for r in jobs.erase_departed_customers(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) > 0

    out = str(tmp_path)
    for _ in range(2):  # a rerun gives the same
        jobs.write_erased(spark, root, out)
    assert jobs.erase_departed_customers(spark, out).count() == 0
    for table in ("a_transaction_lines", "b_customer_extracts"):
        before, after = (spark.read.parquet(f"{r}/{table}.parquet").collect() for r in (root, out))
        cut = {w[1:3] for w in want if w[0] == table}
        assert sorted(map(tuple, after)) == sorted(tuple(r) for r in before if (r.file, r.line_no) not in cut)
    for table in ("c_info_files", "c_info_extracts"):
        cut = {w[1:3] for w in want if w[0] == table}
        left = sorted((r.file, b"".join(bytes(r.content[n:n + 307]) for n in range(0, len(r.content), 307) if (r.file, n) not in cut))
                      for r in spark.read.parquet(f"{root}/{table}.parquet").collect())
        assert sorted((r.file, bytes(r.content)) for r in spark.read.parquet(f"{out}/{table}.parquet").collect()) == left


def test_erasing_named_customers(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    named = jobs.load_a_customers(spark, root).select("custid").first().custid
    jobs.write_erased(spark, root, str(tmp_path), spark.createDataFrame([("A", named)], "system string, id long"))
    assert jobs.load_a_customers(spark, str(tmp_path)).filter(f"custid = {named}").count() == 0
    assert jobs.load_a_transactions(spark, str(tmp_path)).filter(f"custid = {named}").count() == 0


def test_pieces_at_the_ends_and_a_partial_record(spark):
    # Made-up records for the test: the first and third of three go, and a cut-off one stays.
    records = [c_record({"id": n, "fname": "EWA"}) for n in (1, 2, 3)]
    files = files_df(spark, [("f", b"".join(records) + b"xyz"), ("g", records[0]), ("h", records[1])])
    erased = spark.createDataFrame([("f", 0), ("f", 614), ("g", 0)], "file string, position long")
    got = {r.file: bytes(r.content) for r in erasure.without_pieces(files, erased).collect()}
    assert got == {"f": records[1] + b"xyz", "g": b"", "h": records[1]}
