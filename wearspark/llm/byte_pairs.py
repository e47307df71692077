"""Byte-level BPE encoding and decoding with padded matrices.

The distinct pieces of a batch are grouped by length and laid out as rows of a
padded matrix of token ids.  In each round every row merges its leftmost pair of
lowest rank; pair ranks come from a hash table held in arrays, and the gap that
a merge leaves is closed by shifting the rest of the row.  Finished rows leave
the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from wearspark.llm.batches import add_column, remembered
from wearspark.llm.chunks import ChunkEncoder

#: How texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Rows above this many bytes merge over a linked list, as a matrix round costs a whole row.
LONG_ROW = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Ranks of id pairs in an open-addressing hash table of numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        keys, found = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            _, once = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)
            put = once[free[once]]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], found[put]
            rest = np.ones(len(keys), dtype=bool)
            rest[put] = False
            keys, found, slots = keys[rest], found[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, NO_PAIR where the pair doesn't merge or an id is padding (-1)."""
        shape = left.shape
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        out = np.full(keys.shape, NO_PAIR, dtype=np.int32)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = self._slots(keys[open_])
        while len(open_):
            there = self.keys[slots]
            hit = there == keys[open_]
            out[open_[hit]] = self.ranks[slots[hit]]
            go = ~hit & (there >= 0)
            open_, slots = open_[go], (slots[go] + 1) & (len(self.keys) - 1)
        return out.reshape(shape)


def merge_rows(table: PairTable, pieces: list[bytes]) -> list[bytes]:
    """Token ids of byte strings, as bytes; every round merges one pair in each unfinished row."""
    out = [b""] * len(pieces)
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    for i in np.flatnonzero(sizes > LONG_ROW):
        out[i] = _merge_long(table, pieces[i])
    width = 2
    while width <= LONG_ROW:
        in_bucket = np.flatnonzero((sizes > (width // 2 if width > 2 else 0)) & (sizes <= width))
        step = max(1, 2_000_000 // width)
        for at in range(0, len(in_bucket), step):
            _merge_bucket(table, pieces, in_bucket[at:at + step], width, out)
        width *= 2
    return out


def _merge_bucket(table: PairTable, pieces: list[bytes], rows: np.ndarray, width: int, out: list[bytes]) -> None:
    text = b"".join([pieces[i].ljust(width, b"\0") for i in rows.tolist()])
    ids = table.first[np.frombuffer(text, dtype=np.uint8)].reshape(len(rows), width)
    length = np.array([len(pieces[i]) for i in rows.tolist()])
    ids = np.where(np.arange(width) < length[:, None], ids, np.int32(-1))
    ranks = table.rank(ids[:, :-1], ids[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        done = best == NO_PAIR
        if done.any():
            flat, row = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
            for k, (i, n) in enumerate(zip(rows[done].tolist(), length[done].tolist(), strict=True)):
                out[i] = flat[k * row:k * row + 4 * n]
            live = ~done
            rows, ids, ranks, length, at, best = rows[live], ids[live], ranks[live], length[live], at[live], best[live]
            if not len(rows):
                break
        each = np.arange(len(rows))
        ids[each, at] = best
        shift = np.arange(ids.shape[1] - 1) + (np.arange(ids.shape[1] - 1) > at[:, None])
        last = np.full((len(rows), 1), -1, dtype=np.int32)
        ids = np.hstack([np.take_along_axis(ids, shift, axis=1), last])
        ranks = np.hstack([np.take_along_axis(ranks, np.minimum(shift[:, :-1], ranks.shape[1] - 1), axis=1), last])
        ranks[:, -1] = NO_PAIR
        length -= 1
        ranks[each, at] = table.rank(ids[each, at], ids[each, np.minimum(at + 1, width - 1)])
        before = np.flatnonzero(at > 0)
        ranks[before, at[before] - 1] = table.rank(ids[before, at[before] - 1], ids[before, at[before]])
        keep = max(2, int(length.max()))
        if keep <= ids.shape[1] // 2:
            ids, ranks = ids[:, :keep], ranks[:, :keep - 1]
            width = keep


def _merge_long(table: PairTable, piece: bytes) -> bytes:
    """The same merges for one long row: a heap of pairs over a linked list of tokens."""
    ids = table.first[np.frombuffer(piece, dtype=np.uint8)]
    ranks = table.rank(ids[:-1], ids[1:])
    heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NO_PAIR)]
    heapq.heapify(heap)
    ids, current = ids.tolist(), ranks.tolist() + [int(NO_PAIR)]
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    pair_rank: dict[tuple[int, int], int] = {}

    def rank(left: int, right: int) -> int:
        if (left, right) not in pair_rank:
            pair_rank[left, right] = int(table.rank(np.array([left]), np.array([right]))[0])
        return pair_rank[left, right]

    while heap:
        best, i = heapq.heappop(heap)
        if current[i] != best:
            continue
        gone = after[i]
        ids[i], current[gone], after[i] = best, -1, after[gone]
        ids[gone] = -1
        if after[i] < len(ids):
            before[after[i]] = i
        for j in (before[i], i):
            if j >= 0:
                current[j] = rank(ids[j], ids[after[j]]) if after[j] < len(ids) else int(NO_PAIR)
                if current[j] != NO_PAIR:
                    heapq.heappush(heap, (current[j], j))
    return np.array([t for t in ids if t >= 0], dtype="<u4").tobytes()


def piece_encoder(table: PairTable, pattern: str = SPLIT_PATTERN) -> ChunkEncoder:
    """Encodes texts with a pair table, each match of the split pattern on its own."""
    split = regex.compile(pattern)

    def encode_new(texts: list[str]) -> list[bytes]:
        # letters after an optional space are one match
        matches = [[t] if t[1:].isalpha() and t[0] == " " else split.findall(t) for t in texts]
        pieces = list(set().union(*matches))
        ids = dict(zip(pieces, merge_rows(table, [p.encode() for p in pieces]), strict=True))
        return [ids[found[0]] if len(found) == 1 else b"".join([ids[m] for m in found]) for found in matches]

    return ChunkEncoder(encode_new, spaced=True)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column as little-endian unsigned 32-bit integers.

    The rank file is read on the driver and broadcast; its size is that of one
    vocabulary.  Null and empty texts give no ids.  Special-token strings in a text
    are ordinary text.  A column already named like ``ids`` is replaced.
    """
    ranks = read_ranks(ranks_path)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    table = docs.sparkSession.sparkContext.broadcast(PairTable(ranks))

    def to_ids(texts: list[str | None]) -> list[bytes]:
        return remembered(key, lambda: piece_encoder(table.value)).encode(texts)

    return add_column(docs, text, ids, BinaryType(), to_ids)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that a column of ids stands for; null ids give no bytes."""
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def to_bytes(values: list[bytes | None]) -> list[bytes]:
        of = shared.value
        return [b"".join([of[i] for i in np.frombuffer(v or b"", dtype="<u4").tolist()]) for v in values]

    return add_column(encoded, ids, out, BinaryType(), to_bytes)
