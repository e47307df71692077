"""Training sequences whose windows hold the wanted mixture of sources.

Every source is a queue of documents.  In each window a queue earns its share of
the window's tokens.  It serves them in portions of up to one sequence, so that a rare
source saves up for many windows instead of giving a few tokens to each.  Queues
serve their portions at different times, or all rare sources would come at once.
What a queue has served after k windows is a closed formula, so any task can place
any document without knowing the windows before it.  Windows follow each other
without gaps and are cut into sequences of fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearspark.llm.batches import small_batches
from wearspark.llm.token_streams import part_starts, token_stream, written


@dataclass
class Phase:
    """A run of windows in which the same queues take part: each serves ``served`` tokens after its ``start``, in portions."""

    position: int
    windows: int
    start: np.ndarray
    served: np.ndarray
    portion: int

    def __post_init__(self) -> None:
        self.portions = np.maximum(1, -(-self.served // self.portion))
        self.whole, self.rest = np.divmod(self.served, self.portions)
        # multiples of the golden ratio spread any number of queues evenly
        self.ahead = (np.arange(1, len(self.served) + 1) * 0.6180339887498949 % 1 * self.windows).astype(np.int64)

    def after(self, window: int) -> np.ndarray:
        """Tokens each queue has served after so many windows of the phase."""
        done = (window * self.portions + self.ahead) // self.windows
        return done * self.whole + np.minimum(done, self.rest)

    def window_of(self, queue: int, token: int) -> int:
        """The window in which a queue serves a token, counted from the queue's start."""
        whole, rest = int(self.whole[queue]), int(self.rest[queue])
        portion = token // (whole + 1) if token < rest * (whole + 1) else (token - rest) // whole
        return -(-((portion + 1) * self.windows - int(self.ahead[queue])) // int(self.portions[queue])) - 1


def plan_phases(totals: np.ndarray, shares: np.ndarray, window: int, portion: int) -> list[Phase]:
    """Windows by queue totals and wanted shares; a queue that runs out leaves the rest to the others."""
    left, phases, position = totals.astype(np.int64).copy(), [], 0
    earned = np.zeros(len(left))
    while left.any():
        active = np.where(left > 0, shares, 0.0)
        if not active.any():  # only queues without a share are left
            active = left.astype(float)
        rate = active / active.sum() * window
        runs_out = np.divide(left, rate, out=np.full(len(left), np.inf), where=rate > 0)
        windows = max(1, int(np.ceil(runs_out.min() - 1e-9)))
        earned += rate * windows
        served = np.minimum(left, (earned // portion).astype(np.int64) * portion)
        served[runs_out <= runs_out.min() * (1 + 1e-12)] = left[runs_out <= runs_out.min() * (1 + 1e-12)]
        earned -= np.minimum(earned, served)
        phases.append(Phase(position, windows, totals - left, served, portion))
        position += int(served.sum())
        left = left - served
    return phases


def place(phases: list[Phase], queue: int, start: int, length: int, sequence: int) -> Iterator[tuple[int, int, int]]:
    """Where a document's tokens go: (offset in the document, length, position in the packed stream) of each piece.

    ``start`` is the document's place in its queue.  Pieces end with the window's
    tokens of this queue or with the sequence.
    """
    at, end = start, start + length
    for phase in phases:
        first, served = int(phase.start[queue]), int(phase.served[queue])
        while first <= at < first + served and at < end:
            k = phase.window_of(queue, at - first)
            begins, ends = phase.after(k), phase.after(k + 1)
            inside = int((ends - begins)[:queue].sum()) + at - first - int(begins[queue])
            position = phase.position + int(begins.sum()) + inside
            upto = min(end, first + int(ends[queue]))
            while at < upto:
                n = min(upto - at, sequence - position % sequence)
                yield at - start, n, position
                at, position = at + n, position + n


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, sequence: int = 2048, window: int = 64 * 2048,
         source: str = "source", shares: Mapping[str | None, float] | None = None,
         remember: int = 200_000) -> DataFrame:
    """Pack every document into sequences; returns one row for each piece, with its ids.

    Without ``shares`` every window mirrors the corpus, up to a sequence of each source: a
    source's share is its part of all tokens.  With them, sources not named have no share and come last.  Only the
    last sequence can be short of ``sequence`` tokens.  Null texts count as empty and
    still hold the end id; a null source is a source of its own.  The number of
    sources must stay small enough for one row each in every task.  ``remember`` is that of ``token_stream``.

    Columns: doc_id, source, start, length, doc_tokens, sequence_id, offset and ids
    (little-endian unsigned 32-bit integers).
    """
    stream = written(token_stream(docs, tokenizer_path, end_id, queue=source, remember=remember))
    parts = part_starts(stream).collect()  # one row for each partition and source in it
    names = sorted({r["queue"] for r in parts}, key=lambda x: (x is not None, x))
    index = {name: i for i, name in enumerate(names)}
    totals = np.zeros(len(names), dtype=np.int64)
    for r in parts:
        totals[index[r["queue"]]] += r["n_tokens"]
    wanted = totals.astype(float) if shares is None else np.array([shares.get(n, 0.0) for n in names], dtype=float)
    shared = docs.sparkSession.sparkContext.broadcast(
        (index, {(r["part"], r["queue"]): r["part_start"] for r in parts}, plan_phases(totals, wanted, window, sequence)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues, starts, phases = shared.value
        for batch in small_batches(batches):
            found: list[tuple] = []
            ids, bounds = batch["ids"].flatten().to_numpy(), batch["ids"].offsets.to_numpy()
            bounds = bounds - bounds[0]
            keys = zip(batch["part"].to_pylist(), batch["queue"].to_pylist(), batch["before"].to_pylist(), strict=True)
            for row, (part, queue, before) in enumerate(keys):
                size = int(bounds[row + 1] - bounds[row])
                for at, n, position in place(phases, queues[queue], starts[part, queue] + before, size, sequence):
                    piece = ids[bounds[row] + at:bounds[row] + at + n]
                    found.append((row, at, n, size, position // sequence, position % sequence, piece.astype("<u4").tobytes()))
            rows, *rest = zip(*found, strict=True) if found else [()] * 7
            take = pa.array(rows, pa.int32())
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(take), batch["queue"].take(take), *(pa.array(x, t) for x, t in zip(rest, kinds, strict=True))],
                ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return stream.mapInArrow(cut, "doc_id long, source string, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids, joined from the pieces in order."""
    joined = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return joined.select("sequence_id", F.expr("aggregate(pieces.ids, cast('' as binary), (a, x) -> concat(a, x))").alias("ids"))
