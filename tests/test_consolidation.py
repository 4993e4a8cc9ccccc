"""Consolidation against a hand-worked case and a plain-Python run of the same rules."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from landing_builder import (A_CUST_W, A_TRANS_W, c_record, delimited_line, files_df, fixed_line,
                             lines_df)
from recordloom.plans import consolidation as cons
from recordloom.sources.landing import Landing, Sources, parse_landing, valid_records

COMMON = {"fname": "JAN", "street_address": "UL. DŁUGA 1", "district": "POWIAT X",
          "voivodship": "ŁÓDZKIE", "postcode": "00950"}


def _golden_sources(spark) -> Sources:
    # Made-up people and transactions for the test, not real customers.
    def person(lname, **kw):
        return dict(COMMON, lname=lname, **kw)

    a_cust = [person("ALFA", custid=1, preferred="1"), person("BETA", custid=2, preferred=""),
              person("GAMMA", custid=3, preferred="1"), person("DELTA", custid=4, preferred="1", street_address=""),
              person("ETA", custid=5, preferred="1"), person("THETA", custid=6, preferred="1")]
    a_trans = [(1, "PUR", 50, 2), (1, "RET", 20, 1), (1, "CAN", 999, 1), (2, "PUR", 200, 1),
               (4, "PUR", 60, 1), (5, "PUR", 100, 1), (6, "RET", 30, 1), (99, "PUR", 500, 1)]
    b_cust = [[11, "Jan", "alfa", "ul. Długa 1", "Powiat X", "Łódzkie", "950"],
              [14, "JAN", "DELTA", None, "POWIAT X", "ŁÓDZKIE", "00950"],
              [16, "JAN", "theta", "UL. DŁUGA 1", "POWIAT X", "ŁÓDZKIE", "00950"]]
    b_trans = [[1, "P1", 30, 1, "2024-01-01", 11], [2, "P1", 60, 1, "2024-01-01", 14],
               [3, "P1", 100, 2, "2024-01-01", 16], [4, "P1", 150, 1, "2024-01-01", 77],
               [5, "P1", 900, 1, "2024-01-01", None]]
    c_info = [person("ALFA", id=21, est_income=2000, own_or_rent="O"),
              person("BETA", id=22, est_income=9000, own_or_rent="O"),
              person("GAMMA", id=23, est_income=6000, own_or_rent=""),
              person("ETA", id=25, est_income=1000, own_or_rent="R")]
    a_lines = [fixed_line(r, A_CUST_W, "iso-8859-2") for r in a_cust]
    t_lines = [fixed_line({"transid": i + 1, "transtype": t, "transdate": "240101", "custid": c,
                           "prodid": "P1", "quantity": q, "price": p}, A_TRANS_W, "iso-8859-1")
               for i, (c, t, p, q) in enumerate(a_trans)]
    b_lines = [delimited_line(r, "|", "cp1250") for r in b_cust]
    bt_lines = [delimited_line(r, ",", "iso-8859-1") for r in b_trans]
    c_file = b"".join(c_record(r) for r in c_info)

    def load(df, table):
        return valid_records(parse_landing(df, table))

    return Sources(
        load(lines_df(spark, "a.dat", a_lines), "a_customer_lines"),
        load(lines_df(spark, "t.dat", t_lines), "a_transaction_lines"),
        load(lines_df(spark, "b.dat", b_lines), "b_customer_lines"),
        load(lines_df(spark, "bt.csv", bt_lines), "b_transaction_lines"),
        load(files_df(spark, [("c.dat", c_file)]), "c_info_files"),
    )


def test_golden_case(spark):
    src = _golden_sources(spark)
    p = cons.Thresholds(income_threshold=1000, transaction_threshold=100, vip_income=5000, max_reject=1)
    got = {(r.id, r.source, r.lname, r.preferred, r.est_income, r.own_or_rent, r.purchases)
           for r in cons.consolidate_customers(src, p).collect()}
    assert got == {
        (1, "A", "ALFA", "1", 2000, "O", 110),
        (2, "A", "BETA", "2", None, "U", 200),
        (6, "A", "THETA", "1", None, "U", 170),
        (77, "B", None, "2", None, "U", 150),
        (23, "C", "GAMMA", "2", 6000, "", None),
    }
    assert cons.consolidate_customers(src, p).columns == cons.OUTPUT_COLUMNS


def _plain_sources(root):
    def rows(t):
        return pq.read_table(f"{root}/{t}.parquet").to_pylist()
    a_c, _, _ = brute.parse_lines(rows("a_customer_lines"), "a_cust")
    a_t, _, _ = brute.parse_lines(rows("a_transaction_lines"), "a_trans")
    b_c, _, _ = brute.parse_lines(rows("b_customer_lines"), "b_cust")
    b_t, _, _ = brute.parse_lines(rows("b_transaction_lines"), "b_trans")
    c, _ = brute.parse_c(rows("c_info_files"))
    return a_c, a_t, b_c, b_t, c


COLS = ["id", "source", *brute.IDENTITY, "preferred", "est_income", "own_or_rent", "purchases"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_consolidation_matches_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    plain = _plain_sources(root)
    src = Landing(spark, root).sources
    want = Counter(tuple(r[c] for c in COLS) for r in brute.consolidate(*plain))
    got = Counter(tuple(r) for r in cons.consolidate_customers(src).select(*COLS).collect())
    assert got == want

    comb = Counter((r["a_custid"], r["b_custid"], r["purchases"]) for r in brute.combined(*plain[:4])
                   if r["purchases"] > 100000)
    got_comb = Counter((r.a_custid, r.b_custid, r.purchases)
                       for r in cons.high_spenders_combined(src).collect())
    assert got_comb == comb

    retained, removed = brute.split_vips(plain[4])
    assert sorted(r["id"] for r in retained) == sorted(r.id for r in cons.retained_earners(src).collect())
    assert sorted(r["id"] for r in removed) == sorted(r.id for r in cons.removed_vips(src).collect())


def test_threshold_sweep_equals_each_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plain = _plain_sources(root)
    got = {(r.transaction_threshold, r.income_threshold): (r.rows, r.rows_a, r.rows_b, r.rows_c)
           for r in cons.threshold_sweep(Landing(spark, root).sources).collect()}
    assert len(got) == 12
    for (t, i), counts in got.items():
        rows = brute.consolidate(*plain, income=i, spend=t)
        by = Counter(r["source"] for r in rows)
        assert counts == (len(rows), by["A"], by["B"], by["C"])


def test_raising_spend_threshold_never_adds_rows(spark, data_dir):
    src = Landing(spark, os.path.join(data_dir, "sf0.01")).sources
    counts = [cons.high_spenders_combined(src, t).count() for t in (50000, 100000, 200000)]
    assert counts == sorted(counts, reverse=True)
