"""Column functions used by the cleaning steps (built-in Spark expressions only)."""

from recordloom.functions.text import (
    WHITESPACE,
    clean_text,
    is_blank,
    pad_postcode,
    parse_bigint,
    strip_cr,
    trim_ws,
)

__all__ = [
    "WHITESPACE",
    "clean_text",
    "is_blank",
    "pad_postcode",
    "parse_bigint",
    "strip_cr",
    "trim_ws",
]
