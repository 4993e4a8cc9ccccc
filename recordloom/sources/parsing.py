"""Parsers that turn landed legacy records into typed rows.

Every parser is one narrow projection (no shuffle, no Python worker) that yields, per
landed record, the typed fields plus three bookkeeping columns:

* ``_skipped``: a blank line that carries no data;
* ``_reason``: why the record is invalid (NULL when valid), the first that applies of
  ``partial_record``, ``field_count``, ``missing_id`` and ``bad_integer``;
* ``_field``: for ``bad_integer``, the first non-integer field in layout order;
* ``_record``: the record's bytes (for lines, without the trailing CR).

Repeated landings are removed afterwards on the record key, so that the shuffle carries
only the parsed columns a query actually uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import (
    clean_text,
    is_blank,
    null_token,
    pad_postcode,
    strip_cr,
    trim_ws,
    whole_number,
)
from recordloom.layouts import Layout
from recordloom.sources.codepages import from_latin1, latin1, to_bytes

BOOKKEEPING = ["_skipped", "_reason", "_field", "_record"]


def _text_value(text: Column, name: str, codepage: str) -> Column:
    value = clean_text(text, False, codepage)
    if name == "postcode":
        value = pad_postcode(value)
    return value


def _typed_rows(df: DataFrame, layout: Layout, keys: list[str], invalid_first: list[tuple[str, str]],
                skipped: Column) -> DataFrame:
    """Turn raw field columns ``_raw_<name>`` into typed fields plus bookkeeping.

    Done in three projections, so that each field is trimmed and parsed once and the
    rejection reason only reads the per-field flags (this keeps generated code small).
    ``invalid_first`` lists (flag column, reason) checks that precede the id check.
    """
    int_fields = [f.name for f in layout.fields if f.kind == "int"]
    pre = [F.col(c) for c, _ in invalid_first]
    trimmed = df.select(
        *keys, "arrived_at", "_record", skipped.alias("_skipped"), *pre,
        *[(trim_ws(F.col(f"_raw_{f.name}")) if f.kind == "int" or layout.trim else F.col(f"_raw_{f.name}")).alias(f"_raw_{f.name}")
          for f in layout.fields])
    typed = [whole_number(F.col(f"_raw_{f.name}")) if f.kind == "int" else _text_value(F.col(f"_raw_{f.name}"), f.name, layout.codepage)
             for f in layout.fields]
    given = {n: F.coalesce(F.col(f"_raw_{n}") != F.lit(""), F.lit(False)) for n in {*int_fields, layout.id_field}}
    values = trimmed.select(
        *keys, "arrived_at", "_record", "_skipped", *pre, (~given[layout.id_field]).alias("_missing_id"),
        *[value.alias(f.name) for value, f in zip(typed, layout.fields)],
        *[given[n].alias(f"_given_{n}") for n in int_fields])
    bad = {n: F.col(f"_given_{n}") & F.col(n).isNull() for n in int_fields}
    reason = None
    for cond, label in [*[(F.col(c), r) for c, r in invalid_first], (F.col("_missing_id"), "missing_id"),
                        *[(bad[n], "bad_integer") for n in int_fields]]:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    field = None
    for n in int_fields:
        field = F.when(bad[n], F.lit(n)) if field is None else field.when(bad[n], F.lit(n))
    earlier = F.col("_missing_id")
    for c, _ in invalid_first:
        earlier = earlier | F.col(c)
    field = F.when(~earlier, field)
    not_skipped = ~F.col("_skipped")
    return values.select(
        *keys, "arrived_at", *layout.names, "_skipped",
        F.when(not_skipped, reason).alias("_reason"),
        F.when(not_skipped, field).alias("_field"),
        "_record",
    )


def parse_fixed_width_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse landed fixed-width lines (``file, line_no, arrived_at, record``).

    One trailing CR is dropped; fields are cut by byte offset (a field past the end of a
    short line is blank), decoded with the layout's code page, trimmed of white space and
    upper-cased.  Blank text is ``''``.
    """
    latin = lines.select("file", "line_no", "arrived_at", strip_cr(latin1(F.col("record"))).alias("_latin"))
    text = latin.select(
        "file", "line_no", "arrived_at", to_bytes(F.col("_latin")).alias("_record"),
        from_latin1(F.col("_latin"), layout.codepage).alias("_text"))
    raw = text.select(
        "file", "line_no", "arrived_at", "_record", "_text",
        *[F.substring("_text", f.start + 1, f.width).alias(f"_raw_{f.name}") for f in layout.fields])
    return _typed_rows(raw, layout, ["file", "line_no"], [], is_blank(F.col("_text")))


def _field_regex(separator: str) -> str:
    # One field and the separator before it: quoted, if it starts with a quote that closes before the
    # next separator or the end, else everything up to the next separator.
    sep = "\\" + separator
    return rf'(?s){sep}("[^"]*(?:""[^"]*)*"(?={sep}|\z)|[^{sep}]*)'


def _unquoted(part: Column) -> Column:
    inner = F.regexp_replace(F.substring(part, F.lit(2), F.length(part) - 2), '""', '"')
    return F.when(part.rlike(r'(?s)^".*"$'), inner).otherwise(part)


def parse_delimited_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse landed delimited lines.

    One trailing CR is dropped, the line is decoded and split on the separator outside
    double quotes; a quoted field is unquoted (``""`` is one quote).  A field that is
    empty or a missing-value token is NULL.  Text is upper-cased but not trimmed.
    """
    latin = lines.select("file", "line_no", "arrived_at", strip_cr(latin1(F.col("record"))).alias("_latin"))
    text = latin.select(
        "file", "line_no", "arrived_at", to_bytes(F.col("_latin")).alias("_record"),
        from_latin1(F.col("_latin"), layout.codepage).alias("_text"))
    # Few lines hold a quote; all others are split at every separator.
    quoted = F.regexp_extract_all(F.concat(F.lit(layout.separator), "_text"), F.lit(_field_regex(layout.separator)), F.lit(1))
    split = F.split("_text", "\\" + layout.separator, -1)
    parts = text.select(
        "file", "line_no", "arrived_at", "_record", "_text",
        F.when(F.contains("_text", F.lit('"')), F.transform(quoted, _unquoted)).otherwise(split).alias("_parts"))
    raw = [null_token(F.get(F.col("_parts"), i)).alias(f"_raw_{f.name}") for i, f in enumerate(layout.fields)]
    wrong_count = (F.size("_parts") != F.lit(len(layout.fields))).alias("_field_count")
    fields = parts.select("file", "line_no", "arrived_at", "_record", "_text", wrong_count, *raw)
    typed = _typed_rows(fields, layout, ["file", "line_no"], [("_field_count", "field_count")],
                        is_blank(F.col("_text")))
    # A line with the wrong number of fields keeps no values.
    wrong = F.col("_reason") == F.lit("field_count")
    return typed.select(
        "file", "line_no", "arrived_at",
        *[F.when(~wrong | F.col("_reason").isNull(), F.col(n)).alias(n) for n in layout.names],
        "_skipped", "_reason", "_field", "_record",
    )


#: Records that travel as one piece when files are dealt to tasks; about a megabyte.
PIECE_RECORDS = 4096


def frame_records(files: DataFrame, record_length: int) -> DataFrame:
    """Cut whole files (``file, arrived_at, content``) into fixed-length records.

    Returns ``file, offset, arrived_at, record`` with one row per record; a shorter
    trailing piece is kept as a partial record.  Files are first cut into pieces of
    whole records and these are dealt out, so many tasks share one large file.
    """

    def starts(size: Column, step: int) -> Column:
        return F.explode(F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(step))).otherwise(F.array().cast("array<int>")))

    piece = record_length * PIECE_RECORDS
    pieces = files.select("file", "arrived_at", "content", starts(F.length("content"), piece).alias("start")).select(
        "file", "arrived_at", "start", F.substring("content", F.col("start") + 1, F.lit(piece)).alias("piece"))
    dealt = pieces.repartition("file", "start")
    return dealt.select("file", "arrived_at", "start", "piece", starts(F.length("piece"), record_length).alias("at")).select(
        "file",
        (F.col("start") + F.col("at")).cast("bigint").alias("offset"),
        "arrived_at",
        F.substring("piece", F.col("at") + 1, F.lit(record_length)).alias("record"),
    )


def parse_fixed_length_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse landed fixed-length record files into typed rows keyed by (file, offset)."""
    records = frame_records(files, layout.record_length)
    text = records.select(
        "file", "offset", "arrived_at", F.col("record").alias("_record"),
        from_latin1(latin1(F.col("record")), layout.codepage).alias("_text"),
        (F.length("record") < F.lit(layout.record_length)).alias("_partial"))
    raw = text.select(
        "file", "offset", "arrived_at", "_record", "_partial",
        *[F.substring("_text", f.start + 1, f.width).alias(f"_raw_{f.name}") for f in layout.fields])
    return _typed_rows(raw, layout, ["file", "offset"], [("_partial", "partial_record")], F.lit(False))
