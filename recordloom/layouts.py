"""Record layouts of the legacy systems.

A layout is a list of fields ``(name, start, end, kind)`` with byte offsets (start
inclusive, end exclusive) for fixed-width sources, or ``(name, kind)`` in field order for
delimited sources.  ``kind`` is ``"int"`` for BIGINT fields and ``"text"`` otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six columns that identify a person across systems.
IDENTITY = ["fname", "lname", "street_address", "district", "voivodship", "postcode"]


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "int" or "text"
    start: int | None = None  # byte offset, fixed-width only
    end: int | None = None

    @property
    def width(self) -> int:
        return self.end - self.start


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]
    codepage: str
    trim: bool  # fixed-width text is trimmed; delimited text is not
    separator: str | None = None  # delimited layouts only
    record_length: int | None = None  # fixed-length records without separators

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def id_field(self) -> str:
        return self.fields[0].name

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)


def _fixed(*spec):
    return tuple(Field(name, kind, start, end) for name, start, end, kind in spec)


def _delimited(*spec):
    return tuple(Field(name, kind) for name, kind in spec)


# System A customer extract: fixed-width lines, ISO-8859-2.
A_CUSTOMERS = Layout(
    "a_customers",
    _fixed(
        ("custid", 0, 8, "int"),
        ("fname", 8, 28, "text"),
        ("lname", 28, 53, "text"),
        ("street_address", 53, 143, "text"),
        ("district", 143, 173, "text"),
        ("voivodship", 173, 193, "text"),
        ("postcode", 193, 198, "text"),
        ("preferred", 198, 199, "text"),
    ),
    codepage="iso-8859-2",
    trim=True,
)

# System A weekly transaction files: fixed-width lines, ISO-8859-1.
A_TRANSACTIONS = Layout(
    "a_transactions",
    _fixed(
        ("transid", 0, 9, "int"),
        ("transtype", 9, 12, "text"),
        ("transdate", 12, 18, "text"),
        ("custid", 18, 26, "int"),
        ("prodid", 26, 34, "text"),
        ("quantity", 34, 37, "int"),
        ("price", 37, 44, "int"),
        ("discount", 44, 47, "text"),
        ("returnid", 47, 56, "text"),
        ("reason", 56, 86, "text"),
    ),
    codepage="iso-8859-1",
    trim=True,
)

# System B customer extract: '|'-delimited lines, Windows-1250.
B_CUSTOMERS = Layout(
    "b_customers",
    _delimited(
        ("custid", "int"),
        ("fname", "text"),
        ("lname", "text"),
        ("street_address", "text"),
        ("district", "text"),
        ("voivodship", "text"),
        ("postcode", "text"),
    ),
    codepage="cp1250",
    trim=False,
    separator="|",
)

# System B weekly transaction files: ','-delimited lines, ISO-8859-1.
# Price comes before quantity, unlike in A.
B_TRANSACTIONS = Layout(
    "b_transactions",
    _delimited(
        ("transid", "int"),
        ("prodid", "text"),
        ("price", "int"),
        ("quantity", "int"),
        ("transdate", "text"),
        ("custid", "int"),
    ),
    codepage="iso-8859-1",
    trim=False,
    separator=",",
)

# System C customer information: 307-byte EBCDIC records back to back, no separators.
# Bytes are IBM037 whose characters are themselves ISO-8859-2 bytes.
C_INFO = Layout(
    "c_info",
    _fixed(
        ("id", 0, 9, "int"),
        ("fname", 9, 51, "text"),
        ("lname", 51, 83, "text"),
        ("street_address", 83, 193, "text"),
        ("district", 193, 233, "text"),
        ("voivodship", 233, 283, "text"),
        ("postcode", 283, 288, "text"),
        ("est_income", 288, 296, "int"),
        ("own_or_rent", 296, 297, "text"),
        ("info_date", 297, 307, "text"),
    ),
    codepage="cp037>iso-8859-2",
    trim=True,
    record_length=307,
)

# Widths of A customer name and address fields, which cut longer values short.
A_IDENTITY_WIDTHS = {f: A_CUSTOMERS.field(f).width for f in IDENTITY if f != "postcode"}
