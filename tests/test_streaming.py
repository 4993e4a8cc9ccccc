"""Streaming jobs: final state equals the batch result, and restarts change nothing."""

import os
import tempfile
from collections import Counter

import pytest

import brute
from plain_data import parsed
from recordloom import jobs
from recordloom.plans.consolidation import consolidate_customers
from recordloom.sources.landing import Landing
from recordloom.streaming import jobs as st
from recordloom.streaming.consolidate import stream_consolidate


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="recordloom-stream-test-")


def _root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_load_transactions_exactly_once_across_restarts(spark, data_dir, scratch):
    root = _root(data_dir)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    st.load_transactions(spark, root, out, ckpt)
    first = st.typed_transactions(spark, out).count()
    st.load_transactions(spark, root, out, ckpt)  # restart: nothing new to do
    rows = st.typed_transactions(spark, out)
    assert rows.count() == first
    assert rows.select("system", "file", "line_no").distinct().count() == first
    batch = jobs.load_a_transactions(spark, root).count() + jobs.load_b_transactions(spark, root).count()
    assert first == batch


def test_net_spend_equals_plain_totals(spark, data_dir, scratch):
    root = _root(data_dir)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    st.net_spend(spark, root, out, ckpt)
    got = {(r.system, r.custid): (r.net, r.lines) for r in st.current_spend(spark, out).collect()}
    a_c, a_t, b_c, b_t, c = parsed(root)
    want = {("A", k): (v[2], sum(1 for r in a_t if r["custid"] == k and r["transtype"] in ("PUR", "RET")))
            for k, v in brute.net_a(a_t).items()}
    want.update({("B", k): v for k, v in brute.spend_b(b_t).items()})
    assert got == want


def test_spend_alerts_match_plain_running_totals(spark, data_dir, scratch):
    root = _root(data_dir)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    st.spend_alerts(spark, root, out, ckpt)
    got = {r.custid: (r.crossed_at, r.net_at_crossing) for r in st.current_alerts(spark, out).collect()}
    a_c, a_t, b_c, b_t, c = parsed(root)
    by_cust = {}
    for r in a_t:
        if r["custid"] is None or r["transtype"] not in ("PUR", "RET"):
            continue
        a = brute.amount(r) or 0
        by_cust.setdefault(r["custid"], Counter())[r["arrived_at"]] += -a if r["transtype"] == "RET" else a
    want = {}
    for cid, per_time in by_cust.items():
        net = 0
        for t in sorted(per_time):
            net += per_time[t]
            if net > 100000:
                want[cid] = (t, net)
                break
    assert got == want
    st.spend_alerts(spark, root, out, ckpt)
    assert st.current_alerts(spark, out).count() == len(want)


def test_weekly_spend_totals(spark, data_dir, scratch):
    root = _root(data_dir)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    st.weekly_spend(spark, root, out, ckpt)
    rows = st.current_weekly_spend(spark, out).collect()
    assert all(r.week_start.weekday() == 0 for r in rows)
    total_lines = sum(r.lines + r.dropped_late for r in rows)
    late = jobs.late_arrivals(spark, root)
    assert total_lines >= late.count()
    assert sum(r.dropped_late for r in rows) > 0


def test_stream_consolidate_equals_batch(spark, data_dir, scratch):
    root = _root(data_dir)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for table in ("a_transaction_lines", "b_transaction_lines"):
        _split_landing(root, landing, table, parts=1)
    for table in ("a_customer_lines", "b_customer_lines", "c_info_files"):
        os.symlink(f"{root}/{table}.parquet", f"{landing}/{table}.parquet")
    stream_consolidate(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    path = stream_consolidate(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")  # restart
    got = Counter(tuple(r) for r in spark.read.parquet(f"{path}/table").collect())
    want = Counter(tuple(r) for r in consolidate_customers(Landing(spark, root).sources).collect())
    assert got == want
    assert spark.read.text(f"{path}/export").count() == sum(want.values())


def _split_landing(src_root, dst_root, table, parts=5):
    """Copy a landing table as several files in arrival order; repeated rows come last."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{src_root}/{table}.parquet").to_pylist()
    rows.sort(key=lambda r: (r["arrived_at"], r["file"], r["line_no"]))
    seen, first, repeats = set(), [], []
    for r in rows:
        k = (r["file"], r["line_no"])
        (repeats if k in seen else first).append(r)
        seen.add(k)
    chunk = max(1, len(first) // parts + 1)
    pieces = [first[i:i + chunk] for i in range(0, len(first), chunk)] + [repeats]
    schema = pq.read_schema(f"{src_root}/{table}.parquet")
    for i, piece in enumerate(p for p in pieces if p):
        path = f"{dst_root}/{table}-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(piece, schema=schema), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def test_many_small_batches_equal_one_batch(spark, data_dir, scratch):
    root = _root(data_dir)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for t in ("a_transaction_lines", "b_transaction_lines"):
        _split_landing(root, landing, t)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    st.net_spend(spark, landing, out, ckpt, max_files_per_trigger=1)
    st.net_spend(spark, landing, out, ckpt, max_files_per_trigger=1)  # restart
    got = {(r.system, r.custid): (r.net, r.lines) for r in st.current_spend(spark, out).collect()}
    one = f"{scratch}/one"
    st.net_spend(spark, root, f"{one}/out", f"{one}/ckpt")
    want = {(r.system, r.custid): (r.net, r.lines) for r in st.current_spend(spark, f"{one}/out").collect()}
    assert got == want
    st.spend_alerts(spark, landing, f"{scratch}/al", f"{scratch}/alck", max_files_per_trigger=1)
    st.spend_alerts(spark, root, f"{one}/al", f"{one}/alck")
    many = {tuple(r) for r in st.current_alerts(spark, f"{scratch}/al").collect()}
    assert many == {tuple(r) for r in st.current_alerts(spark, f"{one}/al").collect()}


def test_weekly_spend_matches_plain_weeks(spark, data_dir, scratch):
    import datetime as dt
    from collections import defaultdict

    root = _root(data_dir)
    st.weekly_spend(spark, root, f"{scratch}/out", f"{scratch}/ckpt")
    got = {(r.system, r.week_start): (r.amount, r.lines, r.dropped_late)
           for r in st.current_weekly_spend(spark, f"{scratch}/out").collect()}
    a_c, a_t, b_c, b_t, c = parsed(root)
    want = defaultdict(lambda: [0, 0, 0])

    def day(system, s):
        try:
            if system == "A":
                return dt.date(2000 + int(s[:2]), int(s[2:4]), int(s[4:6])) if len(s) == 6 and s.isdigit() else None
            return dt.date.fromisoformat(s) if len(s) == 10 else None
        except ValueError:
            return None

    for system, rows in (("A", a_t), ("B", b_t)):
        for r in rows:
            if system == "A" and r["transtype"] not in ("PUR", "RET"):
                continue
            d = day(system, r["transdate"])
            if d is None:
                continue
            week = d - dt.timedelta(days=d.weekday())
            w = want[(system, week)]
            if r["arrived_at"] < dt.datetime.combine(week + dt.timedelta(days=35), dt.time()):
                a = brute.amount(r) or 0
                w[0] += -a if system == "A" and r["transtype"] == "RET" else a
                w[1] += 1
            else:
                w[2] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_folder_landings_and_very_late_files_count_once(spark, scratch):
    import datetime as dt

    from landing_builder import A_TRANS_W, fixed_line, lines_df

    def land(table, file, when):
        # Made-up lines; each landing is a folder of part files.
        if table.startswith("a"):
            record = fixed_line({"transid": 1, "transtype": "PUR", "custid": 5, "quantity": 1, "price": 10}, A_TRANS_W, "iso-8859-1")
        else:
            record = b"1,P,10,1,2024-01-01,5"
        lines_df(spark, file, [record], when).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{table}.parquet")

    out, ckpt, day = f"{scratch}/out", f"{scratch}/ckpt", dt.datetime(2025, 1, 6)
    for table in ("a_transaction_lines", "b_transaction_lines"):
        land(table, "new", day)
    st.load_transactions(spark, f"{scratch}/in", out, ckpt)
    for table in ("a_transaction_lines", "b_transaction_lines"):
        land(table, "old", day - dt.timedelta(days=60))
        land(table, "new", day)
    st.load_transactions(spark, f"{scratch}/in", out, ckpt)
    rows = sorted((r.system, r.file) for r in st.typed_transactions(spark, out).collect())
    assert rows == [("A", "new"), ("A", "old"), ("B", "new"), ("B", "old")]


def test_state_stays_small_over_many_batches(spark, scratch):
    from recordloom.streaming import state

    ledger = state.landed_ledger(spark, f"{scratch}/ledger")
    for batch in range(23):
        ledger.write(spark.createDataFrame([("A", "f", 5 * batch, 5 * batch + 4)], state.LANDED), batch)
        if batch in (3, 10, 22):
            assert len(ledger.folders()) <= ledger.every
            assert [tuple(r) for r in ledger.fold(ledger.read()).collect()] == [("A", "f", 0, 5 * batch + 4)]
    # A batch that runs again sees only what came before it, and replaces its rows.
    assert ledger.fold(ledger.read(20)).first()["last"] == 104
    ledger.write(spark.createDataFrame([("A", "f", 110, 111)], state.LANDED), 22)
    assert ledger.fold(ledger.read()).first()["last"] == 111


def test_ranges_join_where_they_touch(spark):
    from recordloom.streaming import state

    rows = [("A", "f", i, i) for i in (1, 2, 3, 5, 7, 8, 65535, 65536)] + [("B", "f", 4, 4)]
    found = state.joined_ranges(spark.createDataFrame(rows, state.LANDED)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("A", "f", 1, 3), ("A", "f", 5, 5), ("A", "f", 7, 8), ("A", "f", 65535, 65535), ("A", "f", 65536, 65536), ("B", "f", 4, 4)]


def test_ranges_of_stretches_with_and_without_gaps(spark):
    from recordloom.streaming import state

    for places, want in [([3, 1, 2], [(1, 3)]), ([1, 2, 4, 65535, 65536, 65537], [(1, 2), (4, 4), (65535, 65535), (65536, 65537)])]:
        positions = spark.createDataFrame([("A", "f", p) for p in places], "system string, file string, place long")
        found = state.ranges_of(positions, state.spans_of(positions)).select("first", "last").collect()
        assert sorted(tuple(r) for r in found) == want


def test_running_totals_keep_only_what_they_sum(spark, data_dir, scratch, monkeypatch):
    from recordloom.streaming import state

    kept = []
    real = state.each_key_once
    monkeypatch.setattr(state, "each_key_once", lambda rows, key: kept.append(rows.columns) or real(rows, key))
    st.net_spend(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/out", f"{scratch}/ckpt")
    assert kept and all(columns == ["system", "file", "line_no", "custid", "amount"] for columns in kept)


def test_older_files_in_later_batches_correct_alerts(spark, scratch):
    import datetime as dt

    from landing_builder import A_TRANS_W, fixed_line, lines_df

    def land(file, when, kind, price):
        # Made-up purchases and returns of one customer.
        record = fixed_line({"transid": 1, "transtype": kind, "custid": 5, "quantity": 10, "price": price}, A_TRANS_W, "iso-8859-1")
        lines_df(spark, file, [record], when).coalesce(1).write.mode("append").parquet(f"{scratch}/in/a_transaction_lines.parquet")
        st.spend_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", threshold=1000)
        return [tuple(r) for r in st.current_alerts(spark, f"{scratch}/out").collect()]

    day = lambda n: dt.datetime(2025, 1, n)
    assert land("c", day(20), "PUR", 150) == [(5, day(20), 1500)]
    assert land("c", day(20), "PUR", 150) == [(5, day(20), 1500)]
    assert land("b", day(10), "PUR", 110) == [(5, day(10), 1100)]
    assert land("a", day(5), "RET", 300) == []
    assert land("d", day(25), "PUR", 900) == [(5, day(25), 8600)]


def test_each_update_of_the_consolidation_equals_a_rebuild(spark, data_dir, scratch, monkeypatch):
    from recordloom.plans.consolidation import Thresholds
    from recordloom.streaming import consolidate as con

    root, landing = os.path.join(data_dir, "sf0.001"), f"{scratch}/landing"
    os.makedirs(landing)
    tables = ["a_customer_lines", "a_transaction_lines", "b_customer_lines", "b_transaction_lines", "c_info_files"]
    p = Thresholds(income_threshold=30000, transaction_threshold=50000, vip_income=60000, max_reject=5)
    calls = []
    real = con.updated
    monkeypatch.setattr(con, "updated", lambda *args: calls.append(1) or real(*args))
    for part in range(3):
        # A third of every landing table arrives each time, by line or by file.
        for table in tables:
            rows = spark.read.parquet(f"{root}/{table}.parquet")
            key = "file" if table == "c_info_files" else "line_no"
            rows.filter(f"pmod(hash({key}), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{landing}/{table}.parquet")
        path = stream_consolidate(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", p)
        got = Counter(tuple(r) for r in spark.read.parquet(f"{path}/table").collect())
        want = Counter(tuple(r) for r in consolidate_customers(Landing(spark, landing).sources, p).collect())
        assert got == want and want
    assert len(calls) == 2
