"""Build landing tables from plain records, encoded with Python's codecs.

The encoder shares no code with the Spark decoders, so a round trip checks both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("record", T.BinaryType(), False),
])
FILE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("content", T.BinaryType(), False),
])

A_CUST_W = [("custid", 8), ("fname", 20), ("lname", 25), ("street_address", 90), ("district", 30),
            ("voivodship", 20), ("postcode", 5), ("preferred", 1)]
A_TRANS_W = [("transid", 9), ("transtype", 3), ("transdate", 6), ("custid", 8), ("prodid", 8),
             ("quantity", 3), ("price", 7), ("discount", 3), ("returnid", 9), ("reason", 30)]
C_W = [("id", 9), ("fname", 42), ("lname", 32), ("street_address", 110), ("district", 40),
       ("voivodship", 50), ("postcode", 5), ("est_income", 8), ("own_or_rent", 1), ("info_date", 10)]

WHEN = dt.datetime(2025, 1, 6, 8, 0)


def fixed_line(values: dict, widths, codec: str) -> bytes:
    out = b""
    for name, w in widths:
        v = values.get(name, "")
        v = "" if v is None else str(v)
        num = isinstance(values.get(name), int)
        cell = v.rjust(w) if num else v.ljust(w)
        out += cell[:w].encode(codec)
    return out


def c_record(values: dict) -> bytes:
    text = fixed_line(values, C_W, "iso-8859-2").decode("latin-1")
    return text.encode("cp037")


def delimited_line(values: list, sep: str, codec: str) -> bytes:
    cells = []
    for v in values:
        v = "" if v is None else str(v)
        if sep in v or '"' in v:
            v = '"' + v.replace('"', '""') + '"'
        cells.append(v)
    return sep.join(cells).encode(codec)


def lines_df(spark, file: str, records: list[bytes], when=WHEN):
    rows = [(file, i + 1, when, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def files_df(spark, files: list[tuple[str, bytes]], when=WHEN):
    return spark.createDataFrame([(f, when, c) for f, c in files], FILE_SCHEMA)
