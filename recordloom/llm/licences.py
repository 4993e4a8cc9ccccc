"""Licence notices by an exact set-similarity join, and licence names by their words.

Notices are short template texts. A document states a notice if a window of about the
notice's length, a run of words that may cross line ends, holds at least a given share of
the notice's distinct words. The join puts the notices' words in one global order, rarest
first. A window that meets the threshold must then hold one of a notice's first few words,
so only the places around such words are compared. The number of words that can still be
shared after that position, and the length of the place, rule out more before the exact
count over its windows.

Notices of different licences share most of their words. So the words that tell one from
the others, such as its name and version, are marked in the notice and must stand in the
window too, in their order.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts

#: Names whose words, standing consecutively, label a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices in common use, by label. Deciding words are in square brackets.
NOTICES = {
    "apache-2.0": "Licensed under the [Apache License], Version [2.0]",
    "bsd-3-clause": "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a [Creative Commons Attribution] [4.0] International License",
    "cc-by-nc-4.0": "Licensed under [CC BY-NC] [4.0]",
    "gpl-3.0": "This work is licensed under the [GNU General Public License], version [3]",
    "mit-notice": "Released under the [MIT License]",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated documentation files]",
    "mpl-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
}

#: Words that may stand between two deciding parts, since they don't change which licence is meant.
BETWEEN = ("by", "cc", "gpl", "international", "licence", "license", "mpl", "public", "v", "version")

_WORD = rb"0-9a-z\x80-\xff"
#: Lower-cases A-Z and keeps digits, letters and all bytes from 0x80; the rest, line ends too, become spaces.
_CLEAN = bytes(c if chr(c).isalnum() or c >= 0x80 else 32 for c in range(256)).lower()
_IS_WORD = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])


def clean(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(_CLEAN)


def word_order(docs: DataFrame, notices: dict[str, str], text_column: str = "text") -> list[str]:
    """The notices' words by the number of documents that hold them, rarest first.

    Only counts of the notices' own words reach the driver.
    """
    wanted = {word for notice in notices.values() for word in clean(notice).split()}

    def count(batches):
        sums: dict[bytes, int] = dict.fromkeys(wanted, 0)
        for batch in bounded(batches, "text"):
            for text in texts(batch, "text"):
                for word in wanted.intersection(clean(text).split()):
                    sums[word] += 1
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in sums], "n": list(sums.values())})

    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    seen = {row["word"]: row["n"] for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return sorted((word.decode() for word in wanted), key=lambda word: (seen.get(word, 0), word))


def window_size(notice: str) -> int:
    """Words of a window: those of the notice and a quarter more, for words put in between."""
    return math.ceil(1.25 * len(clean(notice).split()))


def deciding_pattern(notice: str) -> re.Pattern:
    """Finds the notice's deciding parts in words joined by spaces; a number may follow a v, as in v3."""
    parts = [clean(part).split() for part in re.findall(r"\[([^]]*)\]", notice)]
    spelt = [b" ".join([b"v?" * (i == 0 and word.isdigit()) + re.escape(word) for i, word in enumerate(part)]) for part in parts]
    between = rb" (?:(?:" + "|".join(BETWEEN).encode() + rb") )*"
    return re.compile(rb"(?<![^ ])" + between.join(spelt) + rb"(?![^ ])")


class NoticeIndex:
    """The first words of every notice in the global order, with what the length and positional filters need."""

    def __init__(self, notices: dict[str, str], order: list[str], threshold: float):
        self.rank = {word.encode(): i for i, word in enumerate(order)}
        self.notices, self.first = [], defaultdict(list)
        for label, notice in sorted(notices.items()):
            words = sorted({w for w in clean(notice).split()}, key=self.rank.__getitem__)
            needed = max(1, math.ceil(threshold * len(words) - 1e-9))
            for position, word in enumerate(words[: len(words) - needed + 1]):
                self.first[word].append((len(self.notices), position))
            self.notices.append((label, frozenset(words), needed, window_size(notice), deciding_pattern(notice)))
        self.keys = frozenset(self.first)

    def match(self, words: list[bytes]) -> list[tuple[str, float]]:
        """Label and largest share held by one window, of every notice that the text states."""
        if self.keys.isdisjoint(words):
            return []
        places: dict[int, list[list[int]]] = defaultdict(list)
        for at, word in enumerate(words):
            for number, position in self.first.get(word, ()):
                size, spans = self.notices[number][3], places[number]
                # All windows that hold the word; those of words close to each other are one place.
                if spans and at - size < spans[-1][1]:
                    spans[-1][1:] = at + size, min(position, spans[-1][2])
                else:
                    spans.append([max(0, at - size + 1), at + size, position])
        found = []
        for number, spans in places.items():
            share = max(self.share(number, words[start:end], position) for start, end, position in spans)
            if share:
                found.append((self.notices[number][0], share))
        return found

    def share(self, number: int, place: list[bytes], position: int) -> float:
        """Largest share of a notice that a window of the place holds, 0 if none meets the threshold and has the deciding words.

        `position` is that of the first word, in the global order, that both hold.
        """
        _, notice, needed, size, deciding = self.notices[number]
        # No earlier word is shared, so at most the words from here on are.
        if min(len(place), len(notice) - position) < needed or len(notice.intersection(place)) < needed:
            return 0.0
        best = 0
        for start in range(max(1, len(place) - size + 1)):
            window = place[start : start + size]
            shared = len(notice.intersection(window))
            if shared > best and shared >= needed and deciding.search(b" ".join(window)):
                best = shared
        return best / len(notice)


def phrase_pattern(phrase: str) -> re.Pattern:
    between = rb"[^" + _WORD + rb"]+"
    words = [re.escape(word) for word in clean(phrase).split()]
    return re.compile(rb"(?<![" + _WORD + rb"])(?=" + between.join(words) + rb"(?![" + _WORD + rb"]))")


def scan_licences(
    docs: DataFrame,
    notices: dict[str, str] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document with the licences that its whole text names or states.

    Columns: the id; n_words; n_base, the places where a phrase stands; first_word and
    last_word, the smallest and largest word number (from 0) at which one starts, else
    null; base_labels, the phrases' labels; labels, those and the notices' labels, both
    distinct, sorted and joined by commas; score, 1 if a phrase stands, else the largest
    share of a notice found in one window of words, else 0. Parts of a notice in square
    brackets must stand in that window word for word. Words are runs of ASCII letters
    and digits and of any other character from U+0080; A-Z count as a-z. A null text is an
    empty one. Rows are kept as they are, repeated ones too, and other columns are ignored.
    """
    index = NoticeIndex(notices, word_order(docs, notices, text_column), threshold)
    base = [(phrase_pattern(phrase), clean(phrase).split(), label) for phrase, label in phrases.items()]

    def scan(batches):
        for batch in bounded(batches, "text"):
            rows = []
            for text in texts(batch, "text"):
                data = clean(text)
                starts = np.flatnonzero(np.diff(_IS_WORD[np.frombuffer(b" " + data, np.uint8)].astype(np.int8)) == 1)
                places, labels = [], set()
                for pattern, words, label in base:
                    if all(word in data for word in words):
                        at = [m.start() for m in pattern.finditer(data)]
                        places += at
                        labels.update([label] * bool(at))
                found = index.match(data.split())
                numbers = np.searchsorted(starts, sorted(places))
                rows.append(
                    {
                        "n_words": len(starts),
                        "n_base": len(places),
                        "first_word": int(numbers[0]) if places else None,
                        "last_word": int(numbers[-1]) if places else None,
                        "base_labels": ",".join(sorted(labels)),
                        "labels": ",".join(sorted(labels | {label for label, _ in found})),
                        "score": 1.0 if places else max((share for _, share in found), default=0.0),
                    }
                )
            columns = {name: pa.array([row[name] for row in rows], kind) for name, kind in RESULT.items()}
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns.values()], ["id", *columns])

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return kept.mapInArrow(scan, f"id {kept.schema['id'].dataType.simpleString()}, {schema}").withColumnRenamed("id", id_column)


RESULT = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}
