"""Exact Jaccard join of texts by their word shingles.

Each set of shingles is dealt to small parts.  Two similar sets differ in fewer shingles
than they have parts, so some parts are equal, which brings every such pair into one
cluster.  A part holds several shingles, so texts that share one by chance stay apart, however
long they are and however many there are.  Parts of passages that many texts share come
last and connect nothing by themselves; which shingles are common comes from a table of counters
of fixed size.  Any order gives right results, a good one small clusters.  A cluster is joined
exactly by inverted lists over the rarest shingles of each set: lists are
ordered by set size, so whole blocks are skipped by size and by position, and a
set's answers follow where possible from those of a similar set compared before.
Only links that connect something new are kept, so a group of copies never becomes
all its pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from wearspark.llm.components import connected_components
from wearspark.llm.key_filter import may_match
from wearspark.llm.token_streams import written
from wearspark.llm.words import mix, shingles

#: Signatures gathered before a task passes them on.
GATHER = 1_500_000
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 22
#: Shingles compared in one task; larger clusters are cut and their pieces joined pairwise.
CLUSTER_SHINGLES = 1_000_000


def set_key(found: np.ndarray) -> int:
    """A 64-bit digest of a set of shingles."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


@dataclass
class SizeClasses:
    """Classes of set sizes such that a similar set is in the same class or the next."""

    threshold: Fraction
    tops: list[int] = field(default_factory=list)

    def size_class(self, size: int) -> int:
        while not self.tops or self.tops[-1] < size:
            low = self.tops[-1] + 1 if self.tops else 1
            self.tops.append(max(low, floor(low / self.threshold)))
        return int(np.searchsorted(self.tops, size))

    def most_changes(self, size: int, partner: int) -> int:
        """The most shingles that only one of two similar sets of up to these sizes has."""
        t = self.threshold
        return (t.denominator - t.numerator) * (size + partner) // (t.denominator + t.numerator)

    def signatures(self, found: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Hashes of parts of a set, as the smaller and as the larger one of a pair; similar sets share one of them.

        Shingles are dealt to parts by their hash.  A shingle that only one of two sets has changes
        one part, so all parts but ``most_changes`` are equal.  Of a set's parts, in an order that is the
        same for all sets, one more than that is enough.  Parts with many rare shingles come first.
        """
        n, out = len(found), []
        own = self.size_class(n)
        weight = np.where(common[found % np.uint64(COUNTERS)], 1, 17)
        mixed = mix(found)
        for c in range(max(0, own - 1), own + 1):
            self.size_class(self.tops[c] + 1)
            most = self.most_changes(self.tops[c], self.tops[c + 1])
            parts = (5 * most + 8) // 4 if most else 1
            part = (found % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed[np.argsort(part, kind="stable")], dtype=np.uint64)])
            ends = np.cumsum(np.bincount(part, minlength=parts))
            content = total[ends] - total[np.concatenate([[0], ends[:-1]])]
            hashes = mix(content ^ mix(np.arange(parts, dtype=np.uint64) << np.uint64(16) | np.uint64(c + 1)))
            strength = np.minimum(np.bincount(part, weight, minlength=parts), 255).astype(np.uint64)
            partner = self.tops[c] if c < own else min(self.tops[c + 1], n * self.threshold.denominator // self.threshold.numerator)
            first = min(parts, self.most_changes(n, partner) + 1)
            out.append(hashes[np.argsort((np.uint64(255) - strength) << np.uint64(56) | hashes >> np.uint64(8))[:first]])
        return np.concatenate(out)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Whether shingles occur more often than most, by counters that shingles share: as many values for any corpus."""
    slices = 64

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, held, waiting = np.zeros(COUNTERS, dtype=np.uint32), [], 0

        def add() -> None:
            np.add(total, np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32), out=total)
            held.clear()

        for batch in batches:
            for text in batch["text"]:
                held.append(shingles(text, size))
                waiting += len(held[-1])
                if waiting > GATHER:
                    add()
                    waiting = 0
        if held:
            add()
            yield pd.DataFrame({"slice": range(slices), "counts": [zlib.compress(part.tobytes(), 1) for part in np.split(total, slices)]})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTERS // slices, dtype=np.uint64)
        for part in group["counts"]:
            total += np.frombuffer(zlib.decompress(part), dtype=np.uint32)
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    parts = docs.select("text").where("text is not null").mapInPandas(count, "slice int, counts binary")
    found = parts.groupBy("slice").applyInPandas(add_up, "slice int, counts binary").collect()
    if not found:
        return np.zeros(COUNTERS, dtype=bool)
    counts = np.concatenate([np.frombuffer(r["counts"], dtype=np.uint32) for r in sorted(found, key=lambda r: r["slice"])])
    usual = counts.mean()
    return counts > usual + 3 * np.sqrt(usual) + 2


def _first_of_equal(signatures: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct signatures with one owner each, and links from that owner to the others."""
    order = np.argsort(signatures, kind="stable")
    signatures, owners = signatures[order], owners[order]
    new = np.diff(signatures, prepend=~signatures[:1]) != 0
    heads = owners[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(new) else owners
    links = np.column_stack([heads, owners])[heads != owners]
    return signatures[new], owners[new], np.unique(links, axis=0)


def _clusters(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Clusters that hold every similar pair: node (key of a set) and root."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(common_shingles(docs, size))
    row = np.dtype([("low", "<u4"), ("high", "u1"), ("owner", "<u4")])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = SizeClasses(threshold)
        held: list[tuple[np.ndarray, int]] = []

        def pack() -> pd.DataFrame:
            # equal signatures meet here first, so a common one leaves a task once
            every = np.concatenate([s for s, _ in held])
            owners = np.repeat(np.array([k for _, k in held], dtype=np.int64), [len(s) for s, _ in held])
            found, owners, links = _first_of_equal(every, owners)
            bucket = (found % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            found, owners, bucket = found[order] // np.uint64(buckets), owners[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            out = []
            for b, s, o in zip(bucket[np.concatenate([[0], cuts])], np.split(found, cuts), np.split(owners, cuts), strict=True):
                keys, index = np.unique(o, return_inverse=True)
                packed = np.empty(len(s), dtype=row)
                packed["low"], packed["high"], packed["owner"] = s & np.uint64(0xFFFFFFFF), (s >> np.uint64(32)) & np.uint64(0xFF), index
                out.append((int(b), packed.tobytes(), keys.tobytes(), b""))
            out[0] = (*out[0][:3], links.tobytes())
            held.clear()
            return pd.DataFrame(out, columns=["bucket", "signatures", "keys", "links"])

        count = 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text, size)
                if len(found):
                    held.append((classes.signatures(found, common.value), set_key(found)))
                    count += len(held[-1][0])
                    if count > GATHER:
                        yield pack()
                        count = 0
        if held:
            yield pack()

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        packed = [np.frombuffer(s, dtype=row) for s in group["signatures"]]
        found = np.concatenate([p["low"].astype(np.uint64) | p["high"].astype(np.uint64) << np.uint64(32) for p in packed])
        owners = np.concatenate([np.frombuffer(k, dtype=np.int64)[p["owner"]] for p, k in zip(packed, group["keys"], strict=True)])
        _, _, links = _first_of_equal(found, owners)
        local = [np.frombuffer(x, dtype=np.int64).reshape(-1, 2) for x in group["links"]]
        return pd.DataFrame(np.unique(np.concatenate([links, *local]), axis=0), columns=["a", "b"])

    rows = docs.select("text").where("text is not null").mapInPandas(gather, "bucket int, signatures binary, keys binary, links binary")
    return connected_components(rows.groupBy("bucket").applyInPandas(meet, "a long, b long"))


def link_sets(sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Sets are taken by size, each against the smaller ones before it.  The lists of a
    token lie one after the other in sorted arrays, so a list is skipped to its first
    set of fitting size.  Sets that are connected already are skipped as well, which
    leaves few comparisons to each member of a large group of copies.

    Distances are Jaccard distances, a metric: with a leader whose distance to both
    sets is known, many pairs are decided without comparing them.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), i))
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, names, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), dtype=np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    once = int((counts == 1).sum())
    flat = np.concatenate([np.sort(rarity[names[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    t, spread = float(threshold), 1 - float(threshold)

    # the rarest tokens of each set, of which similar sets share one at least, as lists by token
    least_shared = -(-threshold.numerator * sizes // threshold.denominator)
    smallest = np.searchsorted(sizes, least_shared)
    lengths = sizes - least_shared + 1
    owners = np.repeat(np.arange(len(sets)), lengths)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    tokens = flat[bounds[owners] + places]
    owners, places, tokens = (x[tokens >= once] for x in (owners, places, tokens))
    by_token = np.argsort(tokens, kind="stable")
    members, positions = owners[by_token], places[by_token]
    entry = np.empty(len(tokens), dtype=np.int64)
    entry[by_token] = np.arange(len(tokens))
    start = np.searchsorted(tokens[by_token], tokens)
    entries = np.searchsorted(owners, np.arange(len(sets) + 1))

    group = np.arange(len(sets))
    leader, distance = np.arange(len(sets)), np.zeros(len(sets))
    asked, measured, gap = np.full(len(sets), -1), np.full(len(sets), -1), np.zeros(len(sets))
    marked = np.zeros(len(counts), dtype=bool)
    links: list[tuple[int, int]] = []

    def overlaps(x: int, others: np.ndarray) -> np.ndarray:
        own = flat[bounds[x]:bounds[x + 1]]
        marked[own] = True
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(bounds[others] - ends + sizes[others], sizes[others])
        found = np.add.reduceat(marked[flat[at]].astype(np.int64), ends - sizes[others])
        marked[own] = False
        return found

    def similar(x: int, others: np.ndarray) -> np.ndarray:
        heads = np.unique(leader[others])
        new = heads[measured[heads] != x]
        if len(new):
            shared = overlaps(x, new)
            gap[new], measured[new] = 1 - shared / (sizes[x] + sizes[new] - shared), x
            best = new[np.argmin(gap[new])]
            if gap[best] <= 2 * spread and (leader[x] == x or gap[best] < distance[x]):
                leader[x], distance[x] = best, gap[best]
        to_head = gap[leader[others]]
        linked = to_head + distance[others] <= spread - 1e-9
        open_ = ~linked & (np.abs(to_head - distance[others]) <= spread + 1e-9)
        if open_.any():
            rest = others[open_]
            shared = overlaps(x, rest)
            linked[open_] = threshold.denominator * shared >= threshold.numerator * (sizes[x] + sizes[rest] - shared)
        return others[linked]

    for x in range(len(sets)):
        n = sizes[x]
        for e in range(entries[x], entries[x + 1]):
            first = start[e] + np.searchsorted(members[start[e]:entry[e]], smallest[x])
            others = members[first:entry[e]]
            open_ = (group[others] != group[x]) & (asked[others] != x)
            if not open_.any():
                continue
            others = others[open_]
            # all that can still be shared from these positions on
            reach = np.minimum(n - places[e], sizes[others] - positions[first:entry[e]][open_])
            others = others[reach * (1 + t) >= t * (n + sizes[others]) - 1e-9]
            asked[others] = x
            width = 16
            while len(others):
                found = similar(x, others[-width:])
                others, width = others[:-width], 4 * width
                for other, y in zip(*np.unique(group[found], return_index=True), strict=True):
                    links.append((order[x], order[found[y]]))
                    if group[x] == x:
                        group[x] = other
                    else:
                        group[:x + 1][group[:x + 1] == other] = group[x]
                others = others[group[others] != group[x]]
    return links


def _grouped(docs: DataFrame, size: int, threshold: float | str) -> DataFrame:
    """For each row doc_id, version (a hash of the text), n (shingles) and first, the id and version that lead its group."""
    limit = Fraction(str(threshold))
    described = StructType([StructField("n", LongType()), StructField("key", LongType())])

    @F.pandas_udf(described)
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(t, size) for t in texts]
        return pd.DataFrame({"n": [len(x) for x in found], "key": [set_key(x) for x in found]})

    sets = written(docs.select("doc_id", F.xxhash64("text").alias("version"), describe("text").alias("x")).select("doc_id", "version", "x.*"))
    clusters = _clusters(docs, size, limit)
    # one row stands for each set, one with an id if there is any
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version")).alias("first")
    members = (sets.where("n > 0").groupBy("key").agg(first, F.max("n").alias("n")).select("key", "first.doc_id", "first.version", "n")
               .join(clusters.withColumnRenamed("node", "key"), "key"))

    @F.pandas_udf(IntegerType())
    def size_class(sizes: pd.Series) -> pd.Series:
        classes = SizeClasses(limit)
        return sizes.map(classes.size_class)

    # a set meets those of its own size class and of the next one, never the whole cluster
    blocks = members.withColumn("own", size_class("n")).withColumn("block", F.explode(F.array("own", F.col("own") - 1)))
    pieces = blocks.groupBy("root", "block").agg(F.ceil(F.sum("n") / CLUSTER_SHINGLES).cast("int").alias("pieces"),
                                                 F.count("*").alias("sets"), F.min(F.col("own") - F.col("block")).alias("least"))
    # blocks of one set, or of the larger sets alone, have nothing to add
    dealt = blocks.join(pieces.where("sets > 1 and least = 0").drop("sets", "least"), ["root", "block"]).withColumn(
        "piece", F.pmod(F.xxhash64("key"), "pieces").cast("int"))
    tasks = written(dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        F.col("doc_id").alias("id"), F.col("version").alias("of"), "root", "block", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")))
    bodies = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").where("text is not null")
    # most texts are in no cluster and stay where they are
    bodies = bodies.where(may_match(tasks, "id", "of")("doc_id", "version"))
    # equal texts without id would all meet in one task
    bodies = bodies.where("doc_id is not null").unionByName(bodies.where("doc_id is null").dropDuplicates(["version"]))
    texts = bodies.join(tasks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = {set_key(x): x for x in (shingles(t, size) for t in group["text"]) if len(x)}
        keys = list(found)
        return pd.DataFrame([(keys[a], keys[b]) for a, b in link_sets(list(found.values()), limit)], columns=["a", "b"]).astype("int64")

    links = texts.select("text", "root", "block", "low", "high").groupBy("root", "block", "low", "high").applyInPandas(compare, "a long, b long")
    joined = sets.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    return joined.join(joined.where("n > 0").groupBy("root").agg(first), "root", "left").select("doc_id", "version", "n", "first")


def similar_texts(docs: DataFrame, size: int = 5, threshold: float | str = "0.8") -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of at least ``threshold``.

    Sets hold the distinct runs of ``size`` words; a shorter text is one run.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id that links lead to.  Null
    and blank texts have no shingles and stay alone.  Rows that repeat a doc_id stay
    separate rows.  Null ids take part and count as larger than all others.
    """
    return _grouped(docs, size, threshold).select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, size: int = 5, threshold: float | str = "0.8") -> DataFrame:
    """The documents without near copies: one row of each group of similar texts, with the smallest doc_id.

    Rows are told apart by doc_id and text, so an id with two texts loses only the one
    that is a copy.  Null and blank texts all stay.
    """
    leads = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    rows = written(_grouped(docs, size, threshold).where("n > 0").groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_of")).agg(
        F.max(leads).alias("leads"), F.count("*").alias("n")).where("not leads or n > 1"))
    hashed = docs.withColumn("_version", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_of"))
    asked = may_match(rows, "_id", "_of")("doc_id", "_version")  # only these texts are shuffled to the joins
    kept = hashed.where(~asked).unionByName(hashed.where(asked).join(rows, same, "left_anti"))
    repeated = rows.where("leads")
    if not repeated.isEmpty():  # equal rows, of which one stays
        kept = kept.unionByName(hashed.where(asked).join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_version"]))
    return kept.select(*docs.columns)
