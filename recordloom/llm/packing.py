"""Packing by power-of-two decomposition.

Every document's token ids are cut into pieces of binary length: whole pieces of the
longest length, then one piece for each set bit of what is left. A piece is a training
sequence of its own, so no sequence holds tokens of two documents and none needs padding.
Pieces of equal length form a bucket, from which batches of one shape are drawn.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts

PIECES = "start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"

#: Letters that case folding and normalisation treat alike in every Unicode version.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: How the tokenizer file splits lower-case ASCII.
_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
#: Some 60 MB a process, which it keeps for its next tasks.
_CACHED_WORDS = 250_000


class WordIds(dict):
    """Token ids of space-separated words as little-endian bytes, remembered for the words seen last.

    The tokenizer file splits at white space, so a text's ids are those of its words in
    order. Plain words go to the tokenizer's merge model directly, all others through the
    whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.stems: dict[str, bytes] = {}
        # The printable character that stands for each byte in a byte-level vocabulary.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in own]
        self.letters = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(moved)}

        self.bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def stem(self, part: str) -> bytes:
        found = self.stems.get(part)
        if found is None:
            spelt = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            found = self.stems[part] = b"".join([self.bytes[t.id] for t in self.tokenizer.model.tokenize(spelt)])
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
            self.stems.clear()
        if word.isascii() and word.isalpha():
            ids = self.stem(word.lower())
        elif plain := _PLAIN.fullmatch(word):
            ids = self.stem(plain[1].lower()) + (self.stem(plain[2]) if plain[2] else b"")
        elif word.isascii() and word.isprintable() and "<|" not in word:
            ids = b"".join(map(self.stem, _SPLIT.findall(word.lower())))
        else:
            ids = b"".join([self.bytes[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        if len(word) < 100:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def binary_lengths(total: int, longest: int) -> list[int]:
    """`total` as pieces of length `longest`, then falling powers of two."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 2,
    longest: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset.

    `tokenizer` is a tokenizer file that splits at white space and marks word ends; by
    default the one in the folder that TOKENIZER_DIR names. `longest` must be a power of
    two. ids holds the piece's token ids, ids_crc32 their checksum as little-endian
    32-bit numbers, start the number of ids before it in the document, whose doc_tokens
    ids include the closing `end_id`. A null or empty text is just that id. offset is
    always 0, since every piece is a whole sequence. sequence_id is unique and stays the
    same when a task runs again over the same stored input. Repeated rows are packed
    each; other columns are ignored; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        ids_of = word_ids(path)
        for batch in bounded(batches, "text"):
            rows, starts, lengths, crcs, totals, data = [], [], [], [], [], []
            for row, text in enumerate(texts(batch, "text")):
                ids = ids_of.of(text) + end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    crcs.append(zlib.crc32(ids[start * 4 : (start + length) * 4]))
                    totals.append(total)
                    start += length
                data.append(ids)
            flat = pa.array(np.frombuffer(b"".join(data), "<i4"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            columns = [
                batch.column("id").take(pa.array(rows)),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(offsets, flat),
                pa.array(crcs, pa.int64()),
                pa.array(totals, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "ids_crc32", "doc_tokens"])

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = kept.mapInArrow(cut, f"id {kept.schema['id'].dataType.simpleString()}, {PIECES}")
    return pieces.withColumnRenamed("id", id_column).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length to a new folder."""
    packed.write.partitionBy("length").parquet(path)
