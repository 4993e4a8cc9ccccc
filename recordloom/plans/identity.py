"""Identity analysis: who is known where, ambiguous or incomplete identities, near misses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import WHITESPACE, pad_postcode, trim_ws
from recordloom.layouts import A_IDENTITY_WIDTHS, IDENTITY
from recordloom.operators.linkage import all_present, hot_keys, link
from recordloom.sources.landing import Sources


def identity_records(src: Sources) -> DataFrame:
    """Customer records of all systems: system, file, position, id and IDENTITY."""
    a = src.a_customers.select(F.lit("A").alias("system"), "file", F.col("line_no").alias("position"),
                               F.col("custid").alias("id"), *IDENTITY)
    b = src.b_customers.select(F.lit("B").alias("system"), "file", F.col("line_no").alias("position"),
                               F.col("custid").alias("id"), *IDENTITY)
    c = src.c_info.select(F.lit("C").alias("system"), "file", F.col("offset").alias("position"),
                          "id", *IDENTITY)
    return reduce(DataFrame.unionByName, [a, b, c])


def system_overlap(src: Sources) -> DataFrame:
    """Distinct complete identities per combination of systems that know them."""
    recs = identity_records(src).filter(all_present(IDENTITY))
    flags = [F.max(F.col("system") == F.lit(s)).alias(f"in_{s.lower()}") for s in "ABC"]
    per_identity = recs.groupBy(*IDENTITY).agg(*flags)
    return per_identity.groupBy("in_a", "in_b", "in_c").agg(F.count(F.lit(1)).alias("identities"))


def duplicate_ids(src: Sources) -> DataFrame:
    """Ids carried by two or more records of one system, with their distinct variants."""

    def dups(system: str, df: DataFrame, id_col: str, skip: list[str]) -> DataFrame:
        content = [c for c in df.columns if c not in skip]
        return df.groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct(*content)).alias("variants"),
        ).filter(F.col("records") >= 2).select(F.lit(system).alias("system"), "id", "records", "variants")

    line_meta = ["file", "line_no", "arrived_at"]
    return reduce(DataFrame.unionByName, [
        dups("A", src.a_customers, "custid", line_meta),
        dups("B", src.b_customers, "custid", line_meta),
        dups("C", src.c_info, "id", ["file", "offset", "arrived_at"]),
    ])


def ambiguous_identities(src: Sources) -> DataFrame:
    """Complete identities shared by two or more ids within one system."""
    recs = identity_records(src).filter(all_present(IDENTITY))
    return recs.groupBy("system", *IDENTITY).agg(
        F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("records")
    ).filter(F.col("ids") >= 2)


def blank_identity_records(src: Sources) -> DataFrame:
    """Records with an identity field that is '' (A, C) or NULL (B), naming those fields."""
    recs = identity_records(src)
    blank = {c: F.col(c).isNull() | (F.col(c) == F.lit("")) for c in IDENTITY}
    names = _changed_fields([(c, blank[c]) for c in IDENTITY])
    return recs.select("system", "file", "position", "id", names.alias("blank_fields")).filter(
        F.size("blank_fields") > 0)


def _changed_fields(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def padding_mismatches(src: Sources) -> DataFrame:
    """A and B record pairs that would link if B values were trimmed of white space."""
    b = src.b_customers.select(F.col("custid").alias("b_custid"), *[F.col(c).alias(f"raw_{c}") for c in IDENTITY])
    trimmed = {c: trim_ws(F.col(f"raw_{c}")) for c in IDENTITY}
    trimmed["postcode"] = pad_postcode(trimmed["postcode"])
    b = b.select("*", *[trimmed[c].alias(c) for c in IDENTITY])
    a = src.a_customers.select(F.col("custid").alias("a_custid"), *IDENTITY)
    pairs = link(a, b, how="inner")
    differs = reduce(lambda x, y: x | y, [F.col(f"raw_{c}") != F.col(c) for c in IDENTITY])
    fields = _changed_fields([(c, F.col(f"raw_{c}") != F.col(c)) for c in IDENTITY])
    return pairs.filter(differs).select("a_custid", "b_custid", fields.alias("fields"))


def truncation_mismatches(src: Sources) -> DataFrame:
    """A and C record pairs that would link if C values were cut to A's field widths."""
    cut = {c: F.rtrim(F.substring(F.col(f"raw_{c}"), 1, w), F.lit(WHITESPACE))
           for c, w in A_IDENTITY_WIDTHS.items()}
    c = src.c_info.select(F.col("id").alias("c_id"), *[F.col(k).alias(f"raw_{k}") for k in IDENTITY])
    c = c.select("*", *[(cut[k] if k in cut else F.col(f"raw_{k}")).alias(k) for k in IDENTITY])
    a = src.a_customers.select(F.col("custid").alias("a_custid"), *IDENTITY)
    pairs = link(a, c, how="inner")
    longer = [(k, F.length(F.col(f"raw_{k}")) > F.lit(A_IDENTITY_WIDTHS[k]))
              for k in IDENTITY if k in A_IDENTITY_WIDTHS]
    differs = reduce(lambda x, y: x | y, [F.col(f"raw_{k}") != F.col(k) for k in IDENTITY])
    return pairs.filter(differs).select("a_custid", "c_id", _changed_fields(longer).alias("fields"))


def match_rate_by_voivodship(src: Sources) -> DataFrame:
    """Share of A customers per voivodship whose identity B and C also hold."""
    a = src.a_customers.select("custid", *IDENTITY)
    b_ids = src.b_customers.select(*IDENTITY).filter(all_present(IDENTITY)).distinct().withColumn("_b", F.lit(True))
    c_ids = src.c_info.select(*IDENTITY).distinct().withColumn("_c", F.lit(True))
    flagged = a.join(b_ids, IDENTITY, "left").join(c_ids, IDENTITY, "left")
    per_id = flagged.groupBy("voivodship", "custid").agg(
        F.max(F.coalesce("_b", F.lit(False))).alias("in_b"),
        F.max(F.coalesce("_c", F.lit(False))).alias("in_c"))
    out = per_id.groupBy("voivodship").agg(
        F.count(F.lit(1)).alias("a_customers"),
        F.count_if("in_b").alias("in_b"),
        F.count_if("in_c").alias("in_c"))
    return out.select(
        "voivodship", "a_customers", "in_b", "in_c",
        (F.col("in_b") / F.col("a_customers")).cast("double").alias("rate_b"),
        (F.col("in_c") / F.col("a_customers")).cast("double").alias("rate_c"))


def customer_360(src: Sources, net_a: DataFrame, total_b: DataFrame) -> DataFrame:
    """Every customer record of A, B and C side by side, linked by exact identity."""
    a = src.a_customers.select(F.col("custid").alias("a_custid"), *IDENTITY).join(
        net_a.select(F.col("custid").alias("a_custid"), F.col("net").alias("sum_a")), "a_custid", "left")
    b = src.b_customers.select(F.col("custid").alias("b_custid"), *IDENTITY).join(
        total_b.select(F.col("custid").alias("b_custid"), "sum_b"), "b_custid", "left")
    c = src.c_info.select(F.col("id").alias("c_id"), *IDENTITY, "est_income")
    hot = hot_keys([src.a_customers, src.b_customers, src.c_info])
    ab = link(a, b, hot=hot)
    return link(ab, c, hot=hot).select("a_custid", "b_custid", "c_id", *IDENTITY, "sum_a", "sum_b", "est_income")


def identity_clusters(src: Sources) -> DataFrame:
    """Connected components of (system, id) nodes linked by shared complete identities."""
    from recordloom.operators.components import connected_components

    recs = identity_records(src)
    node = F.struct(F.col("system").alias("system"), F.col("id").alias("id"))
    key = F.when(all_present(IDENTITY), F.struct(*IDENTITY))
    labels = connected_components(recs.select(node.alias("node"), key.alias("key")), "node", "key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node.system").alias("system"), F.col("node.id").alias("id"),
        F.col("label.system").alias("cluster_system"), F.col("label.id").alias("cluster_id"),
        "cluster_size")
