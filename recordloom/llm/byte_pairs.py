"""Byte-level byte-pair encoding with a segment tree over byte positions.

A text is split by a pattern, and the bytes of each piece are merged pair by pair, always
the pair of the lowest rank and of equal ones the leftmost. A segment tree over the byte
positions keeps, for every stretch, its lowest pair. The pair to merge is at the root, and
a merge changes the entries of at most three positions, each on one path to the root. So a
piece of n bytes takes n log n steps, however long it is. Pieces that occur again are
remembered.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts

#: Contractions, words, numbers and other signs with the space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_PAIR = 1 << 62
#: Children of a node of the segment tree; the lowest of so few is one fast call.
_FAN = 16
#: Some 50 MB a process, twice.
_CACHED_PIECES = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of lines `base64 id`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece's tokens."""
    n = len(piece)
    if n < 2:
        return [ranks[piece]] if n else []
    rank_of = ranks.get
    # An entry is a pair's rank, then the position at which the pair begins.
    entries = [_NO_PAIR] * (n - 1)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            entries[i] = rank << 32 | i
    # Each level holds the lowest entry of every `_FAN` of the level before.
    levels = [entries]
    while len(levels[-1]) > _FAN:
        below = levels[-1]
        levels.append([min(below[i : i + _FAN]) for i in range(0, len(below), _FAN)])
    # A token begins at i and ends where the next one begins.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    while (lowest := min(levels[-1])) != _NO_PAIR:
        i = lowest & 0xFFFFFFFF
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        rank = rank_of(piece[i : after[end]]) if end < n else None
        entries[i] = _NO_PAIR if rank is None else rank << 32 | i
        changed = [i]
        if gone < n - 1:
            entries[gone] = _NO_PAIR
            changed.append(gone)
        if i:
            left = before[i]
            rank = rank_of(piece[left:end])
            entries[left] = _NO_PAIR if rank is None else rank << 32 | left
            changed.append(left)
        if len(levels) > 1:
            for at in changed:
                for below, level in zip(levels, levels[1:]):
                    at //= _FAN
                    entry = min(below[at * _FAN : (at + 1) * _FAN])
                    if level[at] == entry:
                        break
                    level[at] = entry
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PieceIds(dict):
    """Token ids of a text's pieces as little-endian bytes, remembered for the pieces seen last."""

    def __init__(self, path: str, pattern: str):
        import regex

        self.ranks = read_ranks(path)
        self.split = regex.compile(pattern).findall
        #: What was remembered before the memory was last full.
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode("utf-8", "surrogatepass")
            known = self.ranks.get(data)
            ids = array("I", merge(data, self.ranks) if known is None else [known]).tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def piece_ids(path: str, pattern: str) -> PieceIds:
    return PieceIds(path, pattern)


@lru_cache(maxsize=1)
def tokens_by_id(path: str) -> list[bytes | None]:
    ranks = read_ranks(path)
    found: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        found[rank] = token
    return found


def _ranks_path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(
    docs: DataFrame,
    ranks: str | None = None,
    pattern: str = PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, n_tokens, ids, the token ids of its whole text, and ids_sha256.

    `ranks` is a file of tokens and their ids that holds every single byte; by default the
    one in the folder that TOKENIZER_DIR names. `pattern` says how a text is split; no
    token reaches across a split, and strings of special tokens are ordinary text.
    ids_sha256 is the checksum of the ids as little-endian 32-bit numbers, in hexadecimal,
    by which encodings compare. A null or empty text has no tokens. Repeated rows and rows
    without an id are encoded each, other columns are ignored, and an empty table gives no
    rows.
    """
    path = _ranks_path(ranks)

    def run(batches):
        ids_of = piece_ids(path, pattern)
        for batch in bounded(batches, "text"):
            data = [ids_of.of(text) for text in texts(batch, "text")]
            counts = np.array([len(ids) // 4 for ids in data], np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(data), "<i4")))
            checksums = pa.array([sha256(own).hexdigest() for own in data], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts), ids, checksums], ["id", "n_tokens", "ids", "ids_sha256"])

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = kept.schema["id"].dataType.simpleString()
    return kept.mapInArrow(run, f"id {kind}, n_tokens long, ids array<int>, ids_sha256 string").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: str | None = None, ids_column: str = "ids") -> DataFrame:
    """`encoded` with decoded, the bytes that the token ids stand for.

    They are UTF-8 where the ids are those of a whole text. Null ids give null, no ids
    give no bytes, and an id that is null or not in `ranks` stops the job. A column already
    named decoded is replaced.
    """
    path = _ranks_path(ranks)
    others = [name for name in encoded.columns if name != "decoded"]

    def run(batches):
        token = tokens_by_id(path).__getitem__
        for batch in batches:
            ids = batch.column("ids")
            data = [None if own is None else b"".join(map(token, own.tolist())) for own in _lists(ids)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(data, pa.binary())], ["rest", "decoded"])

    rows = encoded.select(F.struct(*others).alias("rest"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, f"rest {rows.schema['rest'].dataType.simpleString()}, decoded binary").select("rest.*", "decoded")


def _lists(ids: pa.ListArray):
    """The lists of whole numbers as arrays; null for null."""
    if pc.list_flatten(ids).null_count:
        raise ValueError("null among token ids")
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    for known, start, end in zip(ids.is_valid().to_pylist(), offsets, offsets[1:]):
        yield values[start:end] if known else None

