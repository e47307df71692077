"""Removal of passages that repeat, across documents and inside them.

Texts are cut into lines, and lines further after words whose hash is lowest among
their neighbours, so that a passage pasted into another line is cut at the same words.
The shortest runs of such units that are long enough to be a passage are hashed, and
digests are grouped over all documents.  The first occurrence by doc_id and place keeps
a repeated run; elsewhere the words it covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from wearspark.llm.batches import small_batches
from wearspark.llm.words import hash_runs, read_words

#: A word ends a unit if no hash within so many words is lower.
NEIGHBOURS = 3


@dataclass
class Runs:
    """Digest, start and end (code points, up to the next unit) of each run, in the order of the text."""

    digests: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_runs(text: str | None, min_words: int) -> Runs:
    """The runs of units with at least ``min_words`` words that lose them without their first or without their last unit.

    Runs of both sorts together cover every unit of a longer run, wherever it begins and ends.
    """
    words = read_words(text)
    n = len(words.hashes)
    if n < min_words or not n:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none)
    top = np.full(NEIGHBOURS, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded = np.concatenate([top, words.hashes, top])
    lowest = np.ones(n, dtype=bool)
    for i in range(1, NEIGHBOURS + 1):
        lowest &= (padded[NEIGHBOURS - i:NEIGHBOURS - i + n] > words.hashes) & (padded[NEIGHBOURS + i:NEIGHBOURS + i + n] >= words.hashes)
    lines = np.cumsum(words.data == 10)
    lowest[:-1] |= lines[words.starts[1:]] != lines[words.ends[:-1] - 1]
    lowest[-1] = True
    last = np.flatnonzero(lowest) + 1
    first = np.concatenate([[0], last[:-1]])
    units = np.arange(len(last))
    to, since = np.searchsorted(last, first + min_words), np.searchsorted(first, last - min_words, side="right") - 1
    begin, end = np.divmod(np.unique(np.concatenate([(units * len(last) + to)[to < len(last)], (since * len(last) + units)[since >= 0]])), len(last))
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    bounds = np.append(points[words.starts[first]], points[-1])
    return Runs(hash_runs(words.hashes, first[begin], last[end]).view(np.int64), bounds[begin], bounds[end + 1])


def first_places(digests: np.ndarray) -> np.ndarray:
    """For each run of a text, the place of the first run with its digest."""
    _, first, group = np.unique(digests, return_index=True, return_inverse=True)
    return first[group]


def repeated_spans(runs: Runs, kept_by: dict[int, int], doc_id: int) -> list[tuple[int, int, int]]:
    """Start, end and keeping document of each stretch of text that repeated runs cover.

    ``kept_by`` has the earlier document that keeps a run, by the run's first place in this
    text.  Other runs are kept by their first place here.  A later one that overlaps it loses
    only what lies behind it, so each removed word has an earlier copy that stays.
    """
    first = first_places(runs.digests)
    found = []
    for at in np.flatnonzero((first < np.arange(len(first))) | np.isin(first, list(kept_by))).tolist():
        origin = int(first[at])
        start, end = int(runs.starts[at]), int(runs.ends[at])
        if origin not in kept_by:
            start = max(start, int(runs.ends[origin]))
        if start < end:
            found.append((start, end, kept_by.get(origin, doc_id)))
    spans: list[tuple[int, int, int]] = []
    for start, end, keeper in sorted(found):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]), spans[-1][2])
        else:
            spans.append((start, end, keeper))
    return spans


def remove_repeats(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Remove from each text the runs of at least ``min_words`` words that came before.

    Before means in a document with a smaller doc_id, or further up in the same text.  A passage
    loses the units that lie wholly inside it, so a few words at either end can remain; a
    line that repeats up to three words over and over is one unit and stays.
    Adds ``removed``: start and end (code points in the original text) of each run, and
    kept_by, the doc_id that keeps its first run, which can be its own.  Null texts stay null; documents
    without doc_id stay as they are; rows that repeat a doc_id count as one document.  A
    column already named ``removed`` is replaced.
    """
    docs = docs.drop("removed")

    def first_digests(text: str) -> list[int | None]:
        """The digest of each run, null where the text had it before."""
        found = read_runs(text, min_words).digests
        again = first_places(found) < np.arange(len(found))
        return np.where(again, None, found) if again.any() else found

    digests = F.pandas_udf(lambda texts: texts.map(first_digests), ArrayType(LongType()))
    runs = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("_text_version"), F.posexplode(digests("text")).alias("at", "digest")).where("digest is not null")
    shared = runs.groupBy("digest").agg(F.min("doc_id").alias("kept_by"), F.max("doc_id").alias("last")).where("kept_by < last")
    hits = runs.join(shared.drop("last"), "digest").where("kept_by < doc_id").groupBy("doc_id", "_text_version").agg(
        F.collect_set(F.struct("at", "kept_by")).alias("_text_hits"))
    marked = docs.withColumn("_text_version", F.xxhash64("text")).join(hits, ["doc_id", "_text_version"], "left")
    place, columns = docs.columns.index("text"), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kept_by", pa.int64())]))
        for batch in small_batches(batches):
            texts, removed = [], []
            for doc_id, text, hits in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "_text_hits")), strict=True):
                kept_by = {hit["at"]: hit["kept_by"] for hit in hits or []}
                spans = repeated_spans(read_runs(text, min_words), kept_by, doc_id) if text and doc_id is not None else []
                bounds = [0, *(x for start, end, _ in spans for x in (start, end)), len(text or "")]
                texts.append("".join([text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)]) if spans else text)
                removed.append([{"start": a, "end": b, "kept_by": doc} for a, b, doc in spans])
            arrays = [batch[c] for c in columns]
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(removed, kind)], [*columns, "removed"])

    span = StructType([StructField(name, LongType()) for name in ("start", "end", "kept_by")])
    schema = StructType([*docs.schema, StructField("removed", ArrayType(span))])
    return marked.select(*columns, "_text_hits").mapInArrow(cut, schema)
