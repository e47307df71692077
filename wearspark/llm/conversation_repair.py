"""Repair of damaged conversations by the cheapest edits.

A training conversation has an optional system turn and then pairs of a user and an
assistant turn.  Each turn is kept (K), given another role (R) or deleted (D), and
empty turns can be inserted (I).  Depth-first branch and bound finds the cheapest
edits of every conversation; of equally cheap ones it takes those whose letters come
first.  Spark orders and marks the turns; the search sees one letter for each of them,
never a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearspark.llm.batches import small_batches
from wearspark.llm.token_streams import written

#: What each edit costs; a cut-off turn that stays costs CUT_OFF more.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: How far a repaired conversation is: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What follows each state when a user or assistant turn is added.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Where a kept turn leads, by the first letter of its role.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The letter of a turn that has to go.
MUST_GO = "x"

SPACES = " \t\n\x0b\f\r"


def _choices(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn in a state, in order of their letters: (letter, cost, next state)."""
    yield "D", DELETE, state
    if turn != MUST_GO:
        extra = CUT_OFF if turn.isupper() else 0
        if state in (kept := KEPT.get(turn.lower(), {})):
            yield "K", KEEP + extra, kept[state]
        yield "R", RENAME + extra, NEXT[state]


def _least_costs(turns: str) -> list[list[float]]:
    """For every place and state, the least cost of all edits from there to a complete conversation."""
    def with_inserts(costs: list[float]) -> list[float]:
        once = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
        return [min(cost, INSERT + once[NEXT[state]]) for state, cost in enumerate(once)]

    bounds = [with_inserts([0, float("inf"), float("inf"), 0])]
    for turn in reversed(turns):
        later = bounds[-1]
        bounds.append(with_inserts([min(cost + later[to] for _, cost, to in _choices(turn, state)) for state in range(4)]))
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair a conversation.

    ``turns`` has a letter a turn: the first of its role (s, u, a, or o for any other), in
    upper case if its text is cut off, or x if it has to go.

    Branches are tried by their bound, and by letter among equal bounds.  The bounds are
    reached exactly, so the first complete repair of the least cost also has the least
    letters, and every later branch that can't be cheaper is cut.
    """
    bounds = _least_costs(turns)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], int] = {}  # least cost so far of each place and state
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        place, state, cost, depth, letter = stack.pop()
        if cost + bounds[place][state] >= best[0] or reached.get((place, state), float("inf")) <= cost:
            continue
        reached[place, state] = cost
        path[max(depth - 1, 0):] = letter
        if place == len(turns) and state in (START, ASSISTANT):
            best = cost, "".join(path)
            continue
        branches = [(place, "I", INSERT, NEXT[state])]
        if place < len(turns):
            branches += [(place + 1, *choice) for choice in _choices(turns[place], state)]
        ranked = sorted((cost + price + bounds[to_place][to], name, to_place, to, cost + price) for to_place, name, price, to in branches)
        stack += [(to_place, to, total, depth + 1, name) for _, name, to_place, to, total in reversed(ranked)]
    return int(best[0]), best[1]


_remembered_edits = lru_cache(maxsize=10_000)(cheapest_edits)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_remembered_edits if len(turns) < 100 else cheapest_edits)(turns) for turns in batch["turns"].to_pylist()]
        columns = {name: batch[name] for name in batch.schema.names if name != "turns"}
        yield pa.record_batch({**columns, "cost": pa.array([cost for cost, _ in found], pa.int64()),
                               "audit": pa.array([audit for _, audit in found], pa.string())})


def _kept_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each repaired conversation: where they were (0 if inserted) and the role they are given."""
    for batch in small_batches(batches):
        rows, positions, places, roles = [], [], [], []
        for row, audit in enumerate(batch["audit"].to_pylist()):
            letters = np.frombuffer(audit.encode(), dtype="S1")
            stays = letters != b"D"
            number = np.cumsum(stays)[stays]
            from_user = (number - 1 - len(number) % 2) % 2 == 0  # an odd number of turns begins with the system's
            rows.append(np.full(len(number), row))
            positions.append(number)
            places.append(np.where(letters == b"I", 0, np.cumsum(letters != b"I"))[stays])
            roles.append(np.where(letters[stays] == b"K", None, np.where(from_user, "user", "assistant")))
        if rows:
            yield pa.record_batch({
                "conv_id": batch["conv_id"].take(pa.array(np.concatenate(rows))),
                "position": pa.array(np.concatenate(positions), pa.int64()),
                "place": pa.array(np.concatenate(places), pa.int64()), "new_role": pa.array(np.concatenate(roles), pa.string()),
            })


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation (from 1) and its first fault: blank, duplicate or truncated."""
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    line = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.col("seen") > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    return rows.withColumn("seen", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text", F.row_number().over(line).cast("long").alias("place"), fault.alias("fault"),
        F.concat(F.lag(F.left("role", F.lit(1))).over(line), F.left("role", F.lit(1))).alias("initials"))


def _report(marked: DataFrame) -> DataFrame:
    """Counts of faults, and the cheapest edits, of every conversation."""
    initial = F.left("role", F.lit(1))
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)

    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    # place and letter share one number, which keeps a long conversation small
    placed = F.sort_array(F.collect_list(F.col("place") * 128 + F.ascii(letter)))
    summed = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count(F.col("fault") == "blank", "blank"), count(F.col("fault") == "duplicate", "duplicate"),
        count(F.col("fault") == "truncated", "truncated"), count(~F.col("initials").isin("su", "ua", "au"), "illegal"),
        F.array_join(F.transform(placed, lambda x: F.char(x % 128)), "").alias("turns"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in summed.schema if f.name != "turns"]
    return summed.mapInArrow(_search, ", ".join([*kept, "cost long", "audit string"]))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation: (a report a conversation, the repaired turns).

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others are left
    out.  NULL roles and texts count as one space.  Turns stand by ``turn``, NULL first,
    then by role and text.  A turn is blank without a character other than spaces,
    a duplicate if an earlier one of the conversation has its role and text, and truncated
    if it doesn't end with . ! or ?; the first fault counts.  Blank and duplicate turns
    go.  A repaired conversation is empty or has an optional system turn and then pairs of
    user and assistant turns.

    The report has ``gaps`` (numbers missing between the first and last turn), the count
    of each fault, ``illegal`` neighbours, ``cost`` and ``audit``, a letter for each edit.
    Repaired turns have ``conv_id``, ``position``, ``role`` and ``text``.  An empty table
    gives two empty ones.
    """
    marked = written(marked_turns(turns))
    report = written(_report(marked))
    kind = report.schema["conv_id"].dataType.simpleString()
    edits = report.select("conv_id", "audit").mapInArrow(_kept_turns, f"conv_id {kind}, position long, place long, new_role string")
    old = marked.select(F.col("conv_id").alias("old_id"), F.col("place").alias("old_place"), "role", "text")
    repaired = edits.join(old, F.col("conv_id").eqNullSafe(F.col("old_id")) & (F.col("place") == F.col("old_place")), "left")
    return report, repaired.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"),
                                   F.coalesce("text", F.lit("")).alias("text"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``; texts pass by one after another and are never gathered."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        current = digest = None
        for batch in small_batches(batches):
            done = []
            for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield _pairs(done, batch.schema.field("conv_id").type)
        if digest:
            yield _pairs([(current, digest.hexdigest())], batch.schema.field("conv_id").type)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(run, f"conv_id {kind}, sha256 string")


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch({"conv_id": pa.array([r[0] for r in rows], kind), "sha256": pa.array([r[1] for r in rows], pa.string())})
