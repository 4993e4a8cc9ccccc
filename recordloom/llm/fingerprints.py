"""Homomorphic multiset hashes of documents.

A text is the multiset of its paragraphs (lines). Each paragraph is hashed to a vector of
numbers, and a document's fingerprint is the sum of these vectors, each number modulo a
power of two. So the order of paragraphs doesn't matter, and adding or removing one is an
addition to or subtraction from the fingerprint, without the text.

The first two numbers are hashes of the whole paragraph and decide equality. The other 60
are counters. They count in which bits the hashes of the paragraph's phrases are set; a
phrase is up to four words of one sentence. From two documents' counters follows how many
phrases they share, since every counter differs by the sum of random signs of the phrases
that only one of them has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordloom.llm.expressions import bind

#: The hashes are added modulo 2^62.
_WHOLE = (1 << 62) - 1
#: Four counters of 14 bits stand in one number, each below a spare bit that takes the carry.
_WIDTH = 15
_ONES = sum(1 << _WIDTH * lane for lane in range(4))
_COUNTER = (1 << _WIDTH - 1) - 1
_LANES = _COUNTER * _ONES
_SIZE = 0x7FFF_FFFF
_PHRASE = r"(?:[^ \n]*[^ \n.!?] ){0,3}[^ \n]+"


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def fingerprint(text: Column) -> Column:
    """array<long>: two paragraph hash sums, the number of phrases, and 60 counters in 15 numbers. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.split(text, "\n", -1)
    phrases = F.transform(F.regexp_extract_all(text, F.lit(_PHRASE), F.lit(0)), lambda phrase: F.xxhash64(phrase))

    def total(seed: int) -> Column:
        added = lambda sum_, part: (sum_ + F.xxhash64(F.lit(seed), part).bitwiseAND(_long(_WHOLE))).bitwiseAND(_long(_WHOLE))
        return F.aggregate(paragraphs, _long(0), added)

    def counters(hashes: Column, shift: int) -> Column:
        added = lambda sum_, h: (sum_ + F.shiftright(h, shift).bitwiseAND(_long(_ONES))).bitwiseAND(_long(_LANES))
        return F.aggregate(hashes, _long(0), added)

    return bind(phrases, lambda hashes: F.array(total(1), total(2), F.size(hashes).cast("long"), *[counters(hashes, shift) for shift in range(_WIDTH)]))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both (sign 1), or of `left` without those of `right` (sign -1)."""

    def part(a: Column, b: Column, i: Column) -> Column:
        mask = F.when(i < 2, _long(_WHOLE)).when(i == 2, _long(_SIZE)).otherwise(_long(_LANES))
        # a - b is a + (2^k - b) in every lane; the spare bits take what is carried.
        other = b if sign > 0 else mask.bitwiseXOR(b) + F.when(i > 2, _long(_ONES)).otherwise(_long(1))
        return (a + other.bitwiseAND(mask)).bitwiseAND(mask)

    pairs = F.arrays_zip(left.alias("a"), right.alias("b"))
    return F.transform(pairs, lambda pair, i: part(pair["a"], pair["b"], i))


def _signs(print_: Column) -> Column:
    """array<long> of 60: how many more phrases have each bit set than not."""
    size = F.get(print_, F.lit(2))
    lanes = [F.shiftright(F.get(print_, F.lit(3 + i)), _WIDTH * lane).bitwiseAND(_long(_COUNTER)) for i in range(_WIDTH) for lane in range(4)]
    # Twice the counter less the number of phrases, from -2^14 to 2^14, whatever was carried away.
    return F.transform(F.array(*lanes), lambda n: F.pmod(n * 2 - size + (1 << 14), _long(1 << 15)) - (1 << 14))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of phrases that two texts have in common, from 0 to 1; exactly 1 for equal fingerprints."""
    square = lambda values: F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)

    def near(both: Column) -> Column:
        a, b = F.get(both, F.lit(0)), F.get(both, F.lit(1))
        apart = square(F.zip_with(a, b, lambda x, y: x - y))
        return F.greatest(F.lit(0.0), F.lit(1.0) - apart / F.greatest(square(a) + square(b), F.lit(1.0)))

    return F.when(left == right, F.lit(1.0)).otherwise(bind(F.array(_signs(left), _signs(right)), near))


def as_text(print_: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda n: F.lpad(F.hex(n), 16, "0")), ""))
