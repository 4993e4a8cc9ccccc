"""Landing parsers against a plain-Python reading of the same bytes."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from landing_builder import (A_CUST_W, A_TRANS_W, c_record, delimited_line, files_df, fixed_line,
                             lines_df)
from recordloom.layouts import A_CUSTOMERS, A_TRANSACTIONS, B_CUSTOMERS, C_INFO
from recordloom.sources.codepages import decode
from recordloom.sources.landing import Landing, invalid_records, parse_landing, valid_records

TABLES = [("a_customer_lines", "a_cust"), ("a_transaction_lines", "a_trans"),
          ("b_customer_lines", "b_cust"), ("b_transaction_lines", "b_trans"), ("c_info_files", "c")]


def _norm(rows):
    return sorted(tuple(sorted((k, str(v)) for k, v in r.items())) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("table,kind", TABLES)
def test_landing_matches_plain_reading(spark, data_dir, folder, table, kind):
    root = os.path.join(data_dir, folder)
    rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    if kind == "c":
        want_valid, want_bad = brute.parse_c(rows)
    else:
        want_valid, want_bad, _ = brute.parse_lines(rows, kind)
    landing = Landing(spark, root)
    got_valid = [r.asDict() for r in landing.valid(table).collect()]
    got_bad = [tuple(r) for r in invalid_records(landing.parsed(table), table).collect()]
    assert _norm(got_valid) == _norm(want_valid)
    assert sorted((r[1], r[2], r[3], r[4], bytes(r[5])) for r in got_bad) == sorted(
        (a, b, c, d, bytes(e)) for a, b, c, d, e in want_bad)


@pytest.mark.parametrize("codepage", ["iso-8859-1", "iso-8859-2", "cp1250", "cp037>iso-8859-2"])
def test_every_byte_decodes_like_python(spark, codepage):
    data = bytes(range(256))
    df = spark.createDataFrame([(bytearray(data),)], "b binary")
    got = df.select(decode(F.col("b"), codepage).alias("t")).first().t
    stages = codepage.split(">")
    want = data.decode(stages[0], errors="replace")
    for s in stages[1:]:
        want = want.encode("latin-1").decode(s, errors="replace")
    assert got == want and len(got) == 256


def test_same_text_in_three_code_pages(spark):
    word = "ZAŻÓŁĆ GĘŚLĄ JAŹŃ"
    a = lines_df(spark, "a.dat", [fixed_line({"custid": 1, "fname": word}, A_CUST_W, "iso-8859-2")])
    b = lines_df(spark, "b.dat", [delimited_line([1, word, "X", "S", "D", "V", "1"], "|", "cp1250")])
    c = files_df(spark, [("c.dat", c_record({"id": 1, "fname": word}))])
    got = {
        valid_records(parse_landing(a, "a_customer_lines")).first().fname,
        valid_records(parse_landing(b, "b_customer_lines")).first().fname,
        valid_records(parse_landing(c, "c_info_files")).first().fname,
    }
    assert got == {word}


def test_fixed_width_line_rules(spark):
    # Made-up customer lines, including a malformed id and a line without one.
    full = fixed_line({"custid": 5, "fname": "\tJan ", "lname": "Kowalski, Jr", "postcode": "950",
                       "preferred": "1"}, A_CUST_W, "iso-8859-2")
    short = fixed_line({"custid": 6, "fname": "ewa"}, A_CUST_W[:3], "iso-8859-2").rstrip()
    lines = [full + b"\r", short, b"   \r", b"", b"00000x07" + b" " * 10,
             fixed_line({"custid": None, "fname": "NOID"}, A_CUST_W, "iso-8859-2")]
    parsed = parse_landing(lines_df(spark, "a.dat", lines), "a_customer_lines")
    rows = {r.custid: r for r in valid_records(parsed).collect()}
    assert rows[5].fname == "JAN" and rows[5].lname == "KOWALSKI, JR" and rows[5].postcode == "00950"
    assert rows[5].preferred == "1"
    assert rows[6].fname == "EWA" and rows[6].lname == "" and rows[6].postcode == "" and rows[6].preferred == ""
    bad = {r.position: (r.reason, r.field) for r in invalid_records(parsed, "a").collect()}
    assert bad == {5: ("bad_integer", "custid"), 6: ("missing_id", None)}
    assert parsed.filter("_skipped").count() == 2


def test_integer_fields(spark):
    def line(tid, qty, price):
        return fixed_line({"transid": tid, "transtype": "pur", "custid": 3, "quantity": qty, "price": price},
                          A_TRANS_W, "iso-8859-1")
    lines = [line("00123", "+5", "-5"), line("7", " -1", ""), line("8", "1", "12.50"), line("9", "1", "12 3")]
    parsed = parse_landing(lines_df(spark, "t.dat", lines), "a_transaction_lines")
    rows = {r.transid: r for r in valid_records(parsed).collect()}
    assert (rows[123].quantity, rows[123].price, rows[123].transtype) == (5, -5, "PUR")
    assert (rows[7].quantity, rows[7].price) == (-1, None)
    bad = sorted((r.position, r.reason, r.field) for r in invalid_records(parsed, "t").collect())
    assert bad == [(3, "bad_integer", "price"), (4, "bad_integer", "price")]


def test_quote_inside_a_plain_field_is_text(spark):
    # Made-up records with quotes that enclose no field.
    lines = [b'1|A 5" B|C|D|E|F|00001', b'2|"A" B|C"|"D|E|F|00002', b'3|"A"|""|D|E|F|00003']
    parsed = parse_landing(lines_df(spark, "b.dat", lines), "b_customer_lines")
    rows = {r.custid: r for r in valid_records(parsed).collect()}
    assert (rows[1].fname, rows[1].postcode) == ('A 5" B', "00001")
    assert (rows[2].fname, rows[2].lname, rows[2].street_address) == ('"A" B', 'C"', '"D')
    assert (rows[3].fname, rows[3].lname) == ("A", None)


def test_delimited_rules(spark):
    # Made-up records; the last one is deliberately corrupted with an undefined byte.
    lines = [
        b'1|Jan |"ul. ""Pod D\xeabem"" 4"|x|NA|N/A|950',
        b'2|"a|b"|NULL||None|NaN|12345',
        b'3|only|six|fields|x|y',
        b'|no|id|x|y|z|1',
        b'4|a|b|c|d|e|f|g',
        b'5|\x81|b|c|d|e|00001\r',
    ]
    parsed = parse_landing(lines_df(spark, "b.dat", lines), "b_customer_lines")
    rows = {r.custid: r for r in valid_records(parsed).collect()}
    assert rows[1].fname == "JAN " and rows[1].lname == 'UL. "POD DĘBEM" 4'
    assert (rows[1].district, rows[1].voivodship, rows[1].postcode) == (None, None, "00950")
    assert rows[2].fname == "A|B" and rows[2].lname is None and rows[2].street_address is None
    assert rows[5].fname == "�" and rows[5].postcode == "00001"
    bad = sorted((r.position, r.reason) for r in invalid_records(parsed, "b").collect())
    assert bad == [(3, "field_count"), (4, "missing_id"), (5, "field_count")]


def test_fixed_length_records(spark):
    rec1 = c_record({"id": 1, "fname": "anna", "street_address": "UL. A\u0085B", "postcode": "12",
                     "est_income": "0045000", "own_or_rent": "O", "info_date": "2024-01-01"})
    rec2 = bytearray(c_record({"id": 2, "fname": "X", "lname": "Y", "est_income": ""}))
    rec2[60] = 0x00
    rec2[61] = 0x15
    content = rec1 + bytes(rec2) + rec1[:100]
    parsed = parse_landing(files_df(spark, [("c.dat", content), ("c.dat", content)]), "c_info_files")
    rows = {r.id: r for r in valid_records(parsed).collect()}
    assert rows[1].street_address == "UL. A\u0085B" and rows[1].postcode == "00012"
    assert rows[1].est_income == 45000 and rows[1].fname == "ANNA"
    assert rows[2].est_income is None and rows[2].info_date == "" and rows[2].district == ""
    # NUL stays; the EBCDIC NEL after it is trailing white space; nothing shifts.
    assert rows[2].lname == "Y" + " " * 8 + "\x00"
    bad = [(r.position, r.reason) for r in invalid_records(parsed, "c").collect()]
    assert bad == [(614, "partial_record")]


def test_layout_widths_are_contiguous():
    for layout in (A_CUSTOMERS, A_TRANSACTIONS, C_INFO):
        ends = [f.start for f in layout.fields[1:]]
        assert ends == [f.end for f in layout.fields[:-1]]
    assert B_CUSTOMERS.separator == "|"


@pytest.mark.parametrize("codepage", ["iso-8859-1", "iso-8859-2", "cp1250", "cp037>iso-8859-2"])
def test_table_upper_case_equals_spark_upper(spark, codepage):
    from recordloom.sources.codepages import characters, upper

    chars = "".join(characters(codepage))
    row = spark.createDataFrame([(chars,)], "s string").select(
        F.upper("s").alias("spark"), upper(F.col("s"), codepage).alias("table")).first()
    assert row.spark == row.table == chars.upper()


def test_generated_code_of_loads_compiles(spark, data_dir):
    """Each parser fits into compiled code, whatever filter follows it."""
    from recordloom.sources.landing import SOURCES, Landing

    landing = Landing(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        for table in SOURCES:
            rows = landing.valid(table)
            assert rows.filter(rows[rows.columns[3]].isNotNull()).count() > 0
            rows.write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_several_tasks_share_one_large_file(spark, monkeypatch):
    from recordloom.sources import parsing

    monkeypatch.setattr(parsing, "PIECE_RECORDS", 50)
    content = b"".join(b"%07d" % i for i in range(5000)) + b"tail"
    records = parsing.frame_records(files_df(spark, [("big", content), ("empty", b"")]), 7)
    # Adaptive execution would join such small pieces in one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = records.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.offset, bytes(r.record)) for r in rows) == [(i, content[i : i + 7]) for i in range(0, len(content), 7)]
    assert len({r.task for r in rows}) > 4


def test_whole_numbers(spark):
    from recordloom.functions.text import parse_bigint

    texts = ["7", " +07\t", "-3", "", "  ", None, "1.0", "5.", ".5", "+", "1e3", "1 2", "\x017", "7\x01", "\x7f7", "\xa07\x85", "7\x7f",
             "٣", "9223372036854775807", "9223372036854775808", "--1", "1-"]
    value, bad = parse_bigint(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", value.alias("value"), F.coalesce(bad, F.lit(False)).alias("bad")).collect()
    good = {"7": 7, " +07\t": 7, "-3": -3, "\xa07\x85": 7, "9223372036854775807": 2**63 - 1}
    assert {r.t: r.value for r in rows if r.value is not None} == good
    assert {r.t for r in rows if r.bad} == set(texts) - set(good) - {"", "  ", None}


@pytest.mark.parametrize("job", ["spend_b", "net_spend_a"])
def test_parsers_stay_small_enough_to_be_compiled(spark, data_dir, job):
    """The JVM only interprets methods of more than 8,000 bytes, at many times the cost per line."""
    import re

    from recordloom import jobs

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001"))
        code = plan._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
