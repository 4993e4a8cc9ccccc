"""Single-byte code pages as Spark expressions.

Spark decodes only a few charsets without legacy settings, so every record is decoded
as ISO-8859-1 (one character per byte, U+0000..U+00FF) and then mapped to the target
code page with ``translate``.  The mapping tables are derived from Python's codecs when
the module loads.  Only characters that change are passed to ``translate``: a character
mapped to itself must not appear, because ``translate`` treats some identity entries
(NUL) as deletions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode_byte(codepage: str, b: int) -> str:
    """Character for one byte; ``a>b`` chains decode-as-a, re-read-as-b-bytes."""
    data = bytes([b])
    stages = codepage.split(">")
    text = data.decode(stages[0], errors="replace")
    for stage in stages[1:]:
        text = text.encode("latin-1").decode(stage, errors="replace")
    return text


@lru_cache(maxsize=None)
def translation(codepage: str) -> tuple[str, str]:
    """(from, to) strings for ``F.translate`` that turn Latin-1 text into ``codepage``."""
    src, dst = [], []
    for b in range(256):
        ch = _decode_byte(codepage, b)
        if len(ch) != 1:
            raise ValueError(f"{codepage} byte {b:#x} is not one character")
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst)


def latin1(binary: Column) -> Column:
    """Bytes as ISO-8859-1 text: one character per byte, exactly reversible."""
    return F.decode(binary, "ISO-8859-1")


def to_bytes(latin: Column) -> Column:
    """Inverse of :func:`latin1`."""
    return F.encode(latin, "ISO-8859-1")


def from_latin1(latin: Column, codepage: str) -> Column:
    """Re-read Latin-1 text (one character per byte) as text in ``codepage``."""
    src, dst = translation(codepage)
    if not src:
        return latin
    return F.translate(latin, src, dst)


def decode(binary: Column, codepage: str) -> Column:
    """Decode a BINARY column holding single-byte text in ``codepage``.

    Undefined bytes become U+FFFD; the result has one character per byte.
    """
    return from_latin1(latin1(binary), codepage)


@lru_cache(maxsize=None)
def characters(codepage: str) -> tuple[str, ...]:
    """The characters that the 256 bytes of ``codepage`` decode to."""
    return tuple(_decode_byte(codepage, b) for b in range(256))


@lru_cache(maxsize=None)
def upper_case_table(codepage: str) -> tuple[str, str, dict[str, str]]:
    """Upper-casing of the code page's characters, from Python's str.upper.

    Returns (from, to) for the characters that map to one character, and a dict of
    those that expand (for these code pages only ß -> SS).
    """
    src, dst, expand = [], [], {}
    for ch in sorted(set(characters(codepage))):
        up = ch.upper()
        if up == ch:
            continue
        if len(up) == 1:
            src.append(ch)
            dst.append(up)
        else:
            expand[ch] = up
    return "".join(src), "".join(dst), expand


def upper(text: Column, codepage: str) -> Column:
    """Upper-case text decoded from ``codepage``.

    Equal to Spark's ``upper`` on these characters, but a plain character mapping,
    which is several times cheaper per row than full Unicode case mapping.  Text in plain
    ASCII, which has as many bytes as characters, needs neither.
    """
    src, dst, expand = upper_case_table(codepage)
    out = F.translate(text, src, dst)
    for ch, up in expand.items():
        out = F.replace(out, F.lit(ch), F.lit(up))
    return F.when(F.octet_length(text) == F.length(text), F.upper(text)).otherwise(out)
