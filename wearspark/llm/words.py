"""Words of a text with their places and 64-bit hashes, computed for the whole text at once.

A word is a run of bytes other than space and \\t to \\r; A-Z count as a-z.  Hashes
are differences of a running polynomial sum, so no word is cut out on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SEED = np.random.default_rng(20)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = _SEED.integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest input so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            steps = np.repeat(np.array([[_BASE], [_INVERSE]], dtype=np.uint64), 1 << n.bit_length(), axis=1)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end]; equal runs have equal hashes wherever they are."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """Hash, start and end (byte offsets) of each word, and the text's bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def read_words(text: str | None) -> Words:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(hash_runs(_BYTES[data], starts, ends), starts, ends, data)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, one without words none."""
    words = read_words(text).hashes
    count = max(1, len(words) - size + 1) if len(words) else 0
    starts = np.arange(count)
    return np.unique(hash_runs(words, starts, np.minimum(starts + size, len(words))))
