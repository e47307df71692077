"""Remembered encodings of the space-separated chunks of texts.

Byte-pair tokenizers split a text before they merge anything, and they always
split in front of a single space between two visible characters, and between an
ASCII letter or digit and the marks after it.  (Other letters may be rewritten as a letter
and a mark that belongs to the marks behind.)  A text can therefore be encoded chunk by
chunk, and since most chunks of a corpus repeat, each Python worker encodes a chunk
once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import compress
from operator import not_

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: White space other than the space itself.
_OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and c != 32]
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Longer chunks rarely repeat and would fill the memory of the worker.
_KEEP_CHARS = 48


def _has_wide_space(text: str) -> bool:
    """Whether a space touches other white space or an end of the text."""
    return text[:1] == " " or text[-1:] == " " or "  " in text or any(
        s in text and (" " + s in text or s + " " in text) for s in _OTHER_SPACES)


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a bounded memory of chunks.

    ``encode_new`` turns a list of chunk texts into the bytes of their ids.  With
    ``spaced`` a chunk keeps the space in front of it; without, spaces carry no ids.
    ``line`` holds the ids of a line feed between two words if the tokenizer always splits
    there; the words are then looked up apart.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]], spaced: bool, line: bytes | None = None,
                 limit: int = 200_000):
        self.encode_new, self.spaced, self.line, self.limit = encode_new, spaced, line, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _keys(self, text: str) -> list[str]:
        """The chunks of a text; the first is marked by a line feed, which no later chunk starts with."""
        keys = _LONE_SPACE.split(text) if _has_wide_space(text) else text.split(" ")
        keys[0] = "\n" + keys[0]
        return keys

    def _lines(self, missing: set[str]) -> dict[str, list[str]]:
        """Chunks that run over single line feeds, each with its parts; later parts are marked like first chunks."""
        if self.line is None:
            return {}
        cut = {k: k[1:].split("\n") for k in missing if "\n" in k[1:]}
        return {k: [k[0] + rows[0], *("\n" + row for row in rows[1:])] for k, rows in cut.items() if k[1:].split() == rows}

    def _learn(self, missing: set[str]) -> dict[str, bytes]:
        """Ids of chunks not known yet; those with marks at the end are put together from both parts."""
        new = {k: self.older[k] for k in missing & self.older.keys()}
        missing = missing - new.keys()
        if lines := self._lines(missing):
            rows = {row for rows in lines.values() for row in rows if row not in self.known}
            new |= self._learn((missing - lines.keys()) | rows)
            return new | {k: self.line.join([new[x] if x in new else self.known[x] for x in rows]) for k, rows in lines.items()}
        cores = {k: core for k in missing if (core := k.rstrip(_MARKS)) != k and core[-1:].isascii() and core[-1:].isalnum()}
        known, older = self.known, self.older
        ends = {k[len(core):] for k, core in cores.items()}
        encode = [k for k in {*missing, *cores.values()} - cores.keys() if k not in known and k not in older]
        space = " " if self.spaced else ""
        texts = [k[1:] if k[0] == "\n" else space + k for k in encode]
        ids = list(self.encode_new([*texts, *ends]))
        new.update(zip(encode, ids))
        end_ids = dict(zip(ends, ids[len(texts):], strict=True))
        for k, core in cores.items():
            front = next(ids[core] for ids in (new, known, older) if core in ids)
            new[k] = front + end_ids[k[len(core):]]
        return new

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text is an empty one."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(self._keys(text or ""))
            size += len(text or "")
            if size > 1_000_000:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}
        known = self.known
        # chunks known to have no ids show up as gaps too, and stay empty
        found = [list(map(known.get, keys)) for keys in group]
        gaps = [list(compress(range(len(keys)), map(not_, ids))) for keys, ids in zip(group, found, strict=True)]
        new = self._learn({keys[i] for keys, places in zip(group, gaps, strict=True) for i in places})
        for keys, ids, places in zip(group, found, gaps, strict=True):
            for i in places:
                ids[i] = new.get(keys[i], b"")
        known.update((k, v) for k, v in new.items() if len(k) <= _KEEP_CHARS)
        return [b"".join(ids) for ids in found]
