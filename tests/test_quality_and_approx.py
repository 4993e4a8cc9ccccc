"""Data quality, export, approximate statistics, sampling and models."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from plain_data import parsed
from recordloom import jobs
from recordloom.plans import approximate, quality
from recordloom.sources.landing import Landing
from recordloom.sources.sinks import delimited_lines, write_lines

TABLES = {"a_customer_lines": "a_cust", "a_transaction_lines": "a_trans",
          "b_customer_lines": "b_cust", "b_transaction_lines": "b_trans"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_validation_summary_adds_up(spark, root):
    got = {(r.source, r.file): r for r in quality.validation_summary(Landing(spark, root)).collect()}
    for table, kind in TABLES.items():
        rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
        valid, bad, skipped = brute.parse_lines(rows, kind)
        per_file = defaultdict(Counter)
        for r in rows:
            per_file[r["file"]]["rows"] += 1
        for r in valid:
            per_file[r["file"]]["valid"] += 1
        for f, *_ in bad:
            per_file[f]["invalid"] += 1
        for f, _ in skipped:
            per_file[f]["skipped"] += 1
        for f, n in per_file.items():
            g = got[(table, f)]
            distinct = n["valid"] + n["invalid"] + n["skipped"]
            assert (g.records, g.valid, g.invalid, g.skipped, g.repeats) == (
                distinct, n["valid"], n["invalid"], n["skipped"], n["rows"] - distinct)
    files = pq.read_table(f"{root}/c_info_files.parquet").to_pylist()
    landings = Counter(f["file"] for f in files)
    for f, n in landings.items():
        size = len(next(x["content"] for x in files if x["file"] == f))
        g = got[("c_info_files", f)]
        assert g.records == math.ceil(size / 307) and g.repeats == n - 1 and g.skipped == 0


def test_transcode_keeps_one_character_per_byte(spark, root):
    out = quality.transcode_to_utf8(Landing(spark, root))
    rows = out.select("source", "file", "position", F.length("text").alias("n")).collect()
    lines = {}
    for table in TABLES:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            rec = r["record"][:-1] if r["record"].endswith(b"\r") else r["record"]
            lines[(table, r["file"], r["line_no"])] = len(rec)
    for f in pq.read_table(f"{root}/c_info_files.parquet").to_pylist():
        for off in range(0, len(f["content"]), 307):
            lines[("c_info_files", f["file"], off)] = len(f["content"][off:off + 307])
    assert {(r.source, r.file, r.position): r.n for r in rows} == lines


def test_transcoding_deals_lines_out_before_it_looks_for_copies(spark, tmp_path):
    # Lines made up for the test; the second file landed twice.
    lines = [("a.dat", 1, b"one\r"), ("a.dat", 2, b""), *2 * [("b.dat", 1, b"z\xb3oty"), ("b.dat", 2, b" two ")]]
    rows = spark.createDataFrame(lines, "file string, line_no bigint, record binary")
    rows.write.parquet(str(tmp_path / "a_customer_lines.parquet"))
    text = quality.transcode_source(Landing(spark, str(tmp_path)), "a_customer_lines")
    assert sorted(map(tuple, text.collect())) == [
        ("a.dat", 1, "one"), ("a.dat", 2, ""), ("b.dat", 1, "z\u0142oty"), ("b.dat", 2, " two ")]
    # A large file may be read by few tasks, so these must not sort it.
    reading = text._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "Scan parquet" in reading and "Sort" not in reading


def test_export_format(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "A", 'say "hi"', "a|b", "", None, "x", "y", "2", None, "U", -5)],
        "id bigint, source string, fname string, lname string, street_address string, district string,"
        " voivodship string, postcode string, preferred string, est_income bigint, own_or_rent string,"
        " purchases bigint")
    line = delimited_lines(df).first().line
    assert line == '1|A|"say ""hi"""|"a|b"|||x|y|2||U|-5'
    # A rerun replaces the folder for readers that know nothing of this library.
    target = tmp_path / "out"
    for _ in range(2):
        write_lines(delimited_lines(df), str(target))
        assert "".join(p.read_text("utf-8") for p in target.glob("part-*")) == line + "\n"
        assert spark.read.text(str(target)).count() == 1


def test_only_folders_written_here_are_replaced(spark, tmp_path):
    from recordloom.sources.folders import replace_folder

    lines = spark.createDataFrame([("a",)], "line string")
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "notes.txt").write_text("made up for the test")
    with pytest.raises(FileExistsError):
        write_lines(lines, str(tmp_path / "own"))
    assert (tmp_path / "own" / "notes.txt").exists()

    def fail(folder):
        lines.write.text(folder)
        raise RuntimeError("stopped half-way")

    write_lines(lines, str(tmp_path / "out"))
    with pytest.raises(RuntimeError):
        replace_folder(spark, str(tmp_path / "out"), fail)
    assert spark.read.text(str(tmp_path / "out")).count() == 1


def test_transcoded_text_has_one_line_per_record(spark, root, tmp_path):
    records = jobs.transcode_to_utf8(spark, root)
    for _ in range(2):
        folders = jobs.write_transcoded(spark, root, str(tmp_path))
    assert len(folders) == 5
    for folder in folders:
        own = records.filter(F.col("source") == os.path.basename(folder)).orderBy("file", "position")
        want = [r.text.replace("\n", " ").replace("\r", " ") for r in own.collect()]
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        text = "".join(open(os.path.join(folder, p), encoding="utf-8", newline="").read() for p in parts)
        assert text.split("\n")[:-1] == want


def test_export_has_one_line_per_consolidated_row(spark, root):
    assert jobs.export_consolidated_file(spark, root).count() == jobs.consolidate_customers(spark, root).count()


def _rank_ok(values, q, got, slack=0.01):
    v = sorted(values)
    n = len(v)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_approximate_quantiles_within_rank_bound(spark, root):
    a_c, a_t, b_c, b_t, c = parsed(root)
    src = Landing(spark, root).sources
    incomes = [r["est_income"] for r in c if r["est_income"] is not None]
    for r in approximate.approx_income_quantiles(src.c_info).collect():
        assert _rank_ok(incomes, r.q, r.income)
    nets = [v[2] for v in brute.net_a(a_t).values()]
    for r in jobs.approx_spend_quantiles(spark, root).collect():
        assert _rank_ok(nets, r.q, r.net)


def test_approximate_distinct_and_frequent(spark, root):
    a_c, a_t, b_c, b_t, c = parsed(root)
    sets = {s: {brute.key(r) for r in rows} - {None} for s, rows in (("A", a_c), ("B", b_c), ("C", c))}
    sets["ALL"] = sets["A"] | sets["B"] | sets["C"]
    for r in jobs.approx_distinct_identities(spark, root).collect():
        assert abs(r.estimate - len(sets[r.system])) <= 0.03 * len(sets[r.system])
    counts = Counter(r["prodid"] for r in a_t + b_t)
    n = sum(counts.values())
    got = {r.prodid: r.share for r in jobs.approx_top_products(spark, root).collect()}
    assert {p for p, k in counts.items() if k / n >= 0.002} <= set(got)
    assert all(counts[p] / n >= 0.0015 and abs(s - counts[p] / n) <= 0.0005 for p, s in got.items())


def test_stratified_sample_sizes(spark, root):
    a_c, a_t, b_c, b_t, c = parsed(root)
    sizes = Counter(r["voivodship"] for r in c)
    sample = jobs.sample_c_by_voivodship(spark, root)
    got = Counter(r.voivodship for r in sample.collect())
    assert sample.select("file", "offset").distinct().count() == sample.count()
    for v, n in sizes.items():
        assert abs(got.get(v, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def _planted_income_sources(spark, n=400):
    """Made-up customers whose C income grows with their A spend, plus noise."""
    import random

    from recordloom.sources.landing import Sources

    rng = random.Random(5)

    def ident(i):
        return (f"N{i}", f"L{i}", f"S{i}", "D", f"V{i % 4}", f"{i:05d}")

    a_cust, a_trans, c_info = [], [], []
    for i in range(n):
        price = rng.randint(10, 2000)
        qty = rng.randint(1, 20)
        a_cust.append((i, *ident(i)))
        a_trans.append((i, "PUR", price, qty))
        if i % 5 != 0:
            a_trans.append((i, "RET", price // 4, rng.randint(0, 2)))
        income = 20000 + 2 * price * qty + rng.randint(-2000, 2000)
        c_info.append((1000 + i, *ident(i), income))
    cols = "fname string, lname string, street_address string, district string, voivodship string, postcode string"
    return Sources(
        spark.createDataFrame(a_cust, f"custid bigint, {cols}"),
        spark.createDataFrame(a_trans, "custid bigint, transtype string, price bigint, quantity bigint"),
        spark.createDataFrame([], f"custid bigint, {cols}"),
        spark.createDataFrame([], "custid bigint, price bigint, quantity bigint"),
        spark.createDataFrame(c_info, f"id bigint, {cols}, est_income bigint"),
    )


def test_segments_cover_every_spender_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    seg = jobs.customer_segments(spark, root)
    assert seg.count() == seg.select("system", "custid").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}


def test_append_new_loads_each_record_once(spark, data_dir, tmp_path):
    from recordloom.sources.sinks import append_new

    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.load_a_transactions(spark, root)
    target = str(tmp_path / "a_transactions")
    first_files = rows.filter(F.col("file") < "a-trans-p00-w050")
    append_new(first_files, target, ["file", "line_no"])
    append_new(rows, target, ["file", "line_no"])
    append_new(rows, target, ["file", "line_no"])
    loaded = spark.read.parquet(target)
    assert loaded.count() == rows.count() == loaded.select("file", "line_no").distinct().count()
