"""Text cleaning expressions: white space, case, postcodes and integer fields."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.strip() removes, i.e. for which isspace() is true
# (tab, LF, VT, FF, CR, the file/group/record/unit separators, space, NEL, NBSP and
# the Unicode space separators).  Derived from the rule rather than listed by hand.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Tokens of a delimited field that mean "missing".
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "None"]

_SHORT_POSTCODE = r"^[0-9]{1,4}$"


def strip_cr(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(F.endswith(text, F.lit("\r")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def trim_ws(text: Column) -> Column:
    """Trim all white space characters from both ends.

    Spaces go first: trimming them alone is much faster, and mostly nothing else is left to
    trim, as the first and last character then show.
    """
    t = F.trim(text)
    bare = F.substring(t, 1, 1).between("!", "~") & F.substring(t, -1, 1).between("!", "~")
    return F.when(bare, t).otherwise(F.btrim(t, F.lit(WHITESPACE)))


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space string (NULL stays NULL)."""
    return F.ltrim(F.ltrim(text), F.lit(WHITESPACE)) == F.lit("")


def clean_text(text: Column, trim: bool, codepage: str | None = None) -> Column:
    """Upper-case a text field, trimming it first when the source is fixed-width.

    With ``codepage`` the field is known to hold only that code page's characters and
    is upper-cased with a character table.
    """
    value = trim_ws(text) if trim else text
    if codepage is None:
        return F.upper(value)
    from recordloom.sources.codepages import upper

    return upper(value, codepage)


def pad_postcode(text: Column) -> Column:
    """Left-pad a postcode of one to four digits with zeros to five; others unchanged."""
    return F.when(text.rlike(_SHORT_POSTCODE), F.lpad(text, 5, "0")).otherwise(text)


def null_token(text: Column) -> Column:
    """NULL for a delimited field that is empty or a missing-value token."""
    return F.when(text.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def parse_bigint(raw: Column) -> tuple[Column, Column]:
    """Parse an integer field.

    Returns ``(value, bad)``: a blank or NULL field gives value NULL and bad false; an
    optional sign followed by digits (after trimming) gives a BIGINT; anything else,
    including a value outside the BIGINT range, gives bad true.
    """
    t = trim_ws(raw)
    return whole_number(t), (t != F.lit("")) & whole_number(t).isNull()


def whole_number(trimmed: Column) -> Column:
    """BIGINT of an optional sign followed by digits; NULL for any other text and beyond the range.

    The cast alone would also take a fraction, and control characters around the digits.
    """
    ends = F.substring(trimmed, 1, 1).between("+", "9") & F.substring(trimmed, -1, 1).between("0", "9")
    return F.when(ends & ~F.contains(trimmed, F.lit(".")), trimmed.try_cast("bigint"))
