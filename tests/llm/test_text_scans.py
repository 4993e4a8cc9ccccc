"""URL rules, licences, languages and fingerprints against plain readings of their definitions."""

import random
import re
import textwrap

from pyspark.sql import functions as F

from recordloom.llm import fingerprints, languages, licences, urls
from recordloom.llm.neighbours import with_next


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(2)
    hosts = ["org", "a.org", "b.a.org", "x.b.a.org", "com", "aorg", "A.Org", "", "a..org"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/en/12?q=/es/", "/es/#/en/", "/de/é"]
    pages = [(i, f"http://{rng.choice(hosts)}{rng.choice(paths)}") for i in range(300)] + [(300, None), (301, "no scheme"), (None, "x://a.org/en/1")]
    rules = [("org", "/", "allow"), ("a.org", "/en", "block"), ("b.a.org", "/", "allow"), ("a.org", "/en/1", "allow"), ("com", "/es/", "block")]
    rules += [rules[0], ("com", None, "block")]
    judged = urls.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string").selectExpr("*", "0 as host", "0 as path", "0 as slice"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    ).collect()
    assert len(judged) == len(pages)
    by_page = {row["page_id"]: row for row in judged}
    for page, url in pages:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules[:5] if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        row = by_page[page]
        assert (row["host"], row["path"]) == (host, path)
        assert (row["rule"], row["verdict"]) == ((best[0] + best[1], best[2]) if best else (None, "allow")), url


def test_licences_match_a_plain_scan(spark):
    rng = random.Random(3)
    # Made-up texts around real licence names.
    parts = ["MIT\nLicense", "the Apache-License,", "CC BY", "cc by-nc 4.0", "limit license", "é", "GNU general (public) license", "Released under the MIT License.", "x9", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)] + [None, ""]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lower = {c: c + 32 for c in range(65, 91)}
    for row in found:
        text = (texts[row["doc_id"]] or "").translate(lower)
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(row)[1:6] == expected
        notices = set()
        for label, notice in licences.NOTICES.items():
            wanted = set(re.findall("[0-9a-z]+", notice.lower()))
            size = licences.window_size(notice)
            windows = [words[i : i + size] for i in range(len(words))]
            deciding = {"mit-notice": " mit license ", "cc-by-nc-4.0": " cc by nc 4 0 "}.get(label, "none of the others is in the parts")
            if any(len(wanted & set(window)) >= 0.8 * len(wanted) and deciding in f" {' '.join(window)} " for window in windows):
                notices.add(label)
        assert row["labels"] == ",".join(sorted(notices | {label for _, label in places}))


def test_notices_wrapped_over_lines(spark):
    # Made-up files that state one notice each, in comments of several widths.
    rows = []
    for label, notice in licences.NOTICES.items():
        for width in (20, 40, 75):
            text = "\n".join(f" * {line}" for line in textwrap.wrap(f"Copyright by some authors of this file. {notice}. More text.", width))
            rows.append((len(rows), text, label))
    # The words of a notice, but scattered over a long line.
    rows.append((len(rows), " and so on with other things ".join(licences.NOTICES["mpl-2.0"].split()), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    for row in licences.scan_licences(docs).join(docs, "doc_id").collect():
        stated = set(row["labels"].split(",")) & set(licences.NOTICES)
        assert row["label"] in stated if row["label"] else not stated, row


def test_notices_of_similar_licences(spark):
    # Made-up notices, each close in its words to one of another licence.
    cases = {
        "Released under the BSD License.": "",
        "Released under the MIT License.": "mit-notice",
        "Licensed under CC BY 4.0.": "",
        "Licensed under CC BY-NC-SA 4.0.": "",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "This work is licensed under the GNU General Public License, version 2": "",
        "This work is licensed under the GNU Lesser General Public License, version 3": "",
        "This work is licensed under the GNU General Public License (GPL) v3.": "gpl-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "Licensed under the Apache License, Version 1.0": "",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.0": "",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation": "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {row["doc_id"]: row["labels"] for row in licences.scan_licences(docs, phrases={}).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopéü"}
    write = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, write(lang, 60), lang) for i, lang in enumerate(rng.choices([*letters], k=300))] + [(1000, "aaa", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs.filter("doc_id % 3 != 0"))
    odd = [(900, None, "aa"), (901, "12 !?", "aa"), (902, write("aa", 90) + " " + write("cc", 45), "aa")]
    both = docs.filter("doc_id % 3 = 0").union(spark.createDataFrame(odd, docs.schema)).withColumn("score", F.lit("x"))
    found = {row["doc_id"]: row for row in languages.identify(both, model).collect()}
    right = [row["lang_pred"] == row["lang"] for doc, row in found.items() if doc < 900]
    assert sum(right) >= 0.98 * len(right)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[901]["score"] == 0
    assert found[902]["lang_pred"] == "aa" and 0.55 < found[902]["score"] < 0.8 and "cc" in found[902]["lang_shares"]


def test_fingerprints_add_up(spark):
    rows = [(1, "one two three. four\nfive six\nseven", "five six\nseven\none two three. four", "five six", "one two three. four\nseven"), (2, None, "", "a", "b")]
    df = spark.createDataFrame(rows, "i int, text string, turned string, part string, rest string")
    for name in ("text", "turned", "part", "rest"):
        df = df.withColumn(name, fingerprints.fingerprint(F.col(name)))
    df = df.withColumn("sum", fingerprints.combine(F.col("part"), F.col("rest"))).withColumn("less", fingerprints.combine(F.col("text"), F.col("part"), -1))
    first, second = df.orderBy("i").collect()
    assert first["text"] == first["turned"] == first["sum"] and first["less"] == first["rest"]
    assert second["text"] == second["turned"]


def test_fingerprint_of_a_very_long_text(spark):
    df = spark.createDataFrame([("same words all along. " * 40_000, "same words all along. " * 40_001)], "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(name)) for name in "ab")
    assert df.select(fingerprints.likeness(a, b)).first()[0] > 0.9


def test_likeness_follows_shared_text(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(2000)]
    lines = lambda n: ["\n".join(" ".join(rng.choices(words, k=8)) for _ in range(3)) for _ in range(n)]
    rows = []
    for i in range(60):
        own, other = lines(30), lines(30)
        rows.append(("\n".join(own), "\n".join(own[:20] + other[:10]), "\n".join(other)))
    df = spark.createDataFrame(rows, "a string, b string, c string").select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "abc"])
    near, far, same = df.select(*[F.avg(fingerprints.likeness(F.col("a"), F.col(c))) for c in "bca"]).first()
    assert 0.55 < near < 0.78 and far < 0.15 and same == 1


def test_next_row_in_descending_order(spark):
    keys = random.Random(6).sample(range(10**6), 500)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    found = {row["k"]: row["next"] for row in with_next(df, "k", F.col("v"), "next").collect()}
    down = sorted(keys, reverse=True)
    assert found == {k: str(down[(i + 1) % len(down)]) for i, k in enumerate(down)}
    assert with_next(df.limit(1), "k", F.col("v"), "next").first()["next"] is not None


def test_a_dominant_domain_is_dealt_to_several_tasks(spark):
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://one.org/', id) as url")
    rules = spark.createDataFrame([("org", "/", "block"), ("one.org", "/1", "allow")], "host string, path string, verdict string")
    judged = urls.judge_urls(pages, rules)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(domain" in plan and any("slice" in line for line in plan.split("\n") if "REPARTITION_BY_COL" in line)
    assert judged.groupBy("verdict").count().orderBy("verdict").collect()[0]["count"] == 1111
