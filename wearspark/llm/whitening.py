"""Whitening of embeddings from exact integer cross-products.

Vectors become integers.  Each task packs the bits of its rows into 64-bit words, one
row of words for each dimension and bit; counting the common bits of two such rows and
weighing the counts by their powers of two gives the sum of products of two
dimensions without rounding.  The sums are centred as integers, so nearly equal large
numbers cancel exactly before anything is divided.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose bits are packed together.
BLOCK = 8192


def as_integers(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * component) of every component; NULL for a vector that is null or holds a null or non-finite one."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns of an int64 matrix, as Python integers."""
    count, width = rows.shape
    least = rows.min(axis=0)
    shifted = rows.view(np.uint64) - least.view(np.uint64)  # from 0 up, whatever the sign
    used = np.bitwise_or.reduce(shifted, axis=0)
    bits = np.array([(d, b) for d in range(width) for b in range(int(used[d]).bit_length())], dtype=np.int64).reshape(-1, 2)
    planes = np.zeros((len(bits), -(-count // 64) * 8), dtype=np.uint8)
    for at, (d, b) in enumerate(bits):
        packed = np.packbits((shifted[:, d] >> np.uint64(b)).astype(np.uint8) & 1)
        planes[at, :len(packed)] = packed
    words = planes.view(np.uint64)

    products = np.zeros((width, width), dtype=object)
    of_dimension = np.searchsorted(bits[:, 0], np.arange(width + 1))
    exact = 2 * int(bits[:, 1].max(initial=0)) + count.bit_length() < 60
    weights = np.array([1 << int(b) for b in bits[:, 1]], dtype=np.int64 if exact else object)
    for d in range(width):
        first = of_dimension[d]
        line = np.zeros(len(bits) - first, dtype=weights.dtype)
        for at in range(first, of_dimension[d + 1]):
            common = np.bitwise_count(words[at] & words[first:]).sum(axis=1, dtype=np.int64)
            line = line + common.astype(weights.dtype) * weights[at]
        line = line * weights[first:]
        for other in range(d, width):
            total = line[of_dimension[other] - first:of_dimension[other + 1] - first].sum()
            products[d, other] = products[other, d] = int(total)

    low = least.astype(object)
    sums = np.array([int(s) for s in _column_sums(shifted)], dtype=object)
    return products + np.outer(low, sums) + np.outer(sums, low) + count * np.outer(low, low)


def _column_sums(values: np.ndarray) -> list[int]:
    halves = (values >> np.uint64(32)).sum(axis=0, dtype=np.uint64), (values & np.uint64(0xFFFFFFFF)).sum(axis=0, dtype=np.uint64)
    return [(int(high) << 32) + int(low) for high, low in zip(*halves, strict=True)]


def _matrices(column: pa.Array, rows: int) -> Iterator[np.ndarray]:
    """The vectors of an Arrow list column as matrices of up to ``rows`` rows, one for each length of vector."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        own = column if (lengths == length).all() else column.filter(pa.array(lengths == length))
        matrix = own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), length)
        for at in range(0, len(matrix), rows):
            yield np.ascontiguousarray(matrix[at:at + rows])


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and products of the rows of a task: (length, place, total), place -1 for the count."""
    totals: dict[int, list] = {}
    waiting: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(width: int) -> None:
        rows = np.concatenate(waiting.pop(width))
        ones = np.column_stack([rows, np.ones(len(rows), dtype=np.int64)])  # its products are the count and the sums
        found = cross_products(ones)
        totals[width] = totals[width] + found if width in totals else found

    for batch in batches:
        for rows in _matrices(batch["x"], BLOCK):
            width = rows.shape[1]
            waiting[width].append(rows)
            if sum(map(len, waiting[width])) >= BLOCK:
                add(width)
    for width in list(waiting):
        add(width)
    for width, found in totals.items():
        places = np.triu_indices(width + 1)
        yield pa.record_batch({
            "length": pa.array([width] * len(places[0]), pa.int32()),
            "i": pa.array(places[0], pa.int32()), "j": pa.array(places[1], pa.int32()),
            "total": pa.array([Decimal(int(v)) for v in found[places]], pa.decimal128(38, 0)),
        })


@dataclass
class Whitening:
    """Statistics of distinct integer vectors, and the projection that whitens them."""

    count: int
    sums: list[int]
    directions: np.ndarray  # one column for each component, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @property
    def length(self) -> int:
        return len(self.sums)


def fit(integers: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on the distinct vectors of column ``x``; None if there is none.

    Where vectors differ in length, the length that most distinct vectors have counts
    (of equally many the greatest).  What reaches the caller is one number for every
    two dimensions, however many rows there are.
    """
    parts = integers.where("size(x) > 0").select("x").distinct().mapInArrow(
        _partial_sums, "length int, i int, j int, total decimal(38,0)")
    totals = parts.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).groupBy("length").agg(
        F.max(F.when((F.col("i") == F.col("length")) & (F.col("j") == F.col("length")), F.col("total"))).alias("count"),
        F.collect_list(F.struct("i", "j", F.col("total").cast("string").alias("total"))).alias("totals"))
    best = totals.orderBy(F.desc("count"), F.desc("length")).first()
    if best is None:
        return None
    width, n = best.length, int(best["count"])
    products = np.zeros((width + 1, width + 1), dtype=object)
    for i, j, total in best.totals:
        products[i, j] = products[j, i] = int(total)
    sums = products[width, :width]
    centred = n * products[:width, :width] - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in line] for line in centred.tolist()])
    trace = sum(centred.diagonal().tolist()) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, directions = variances[order], directions[:, order]
    varied = variances > trace * 1e-13
    error = None
    if varied.any():
        projection = directions[:, varied] / np.sqrt(variances[varied])
        error = float(np.abs(projection.T @ covariance @ projection - np.eye(int(varied.sum()))).max())
    return Whitening(n, sums.tolist(), directions, np.where(varied, variances, np.nan),
                     variances / trace if trace else np.full(len(order), np.nan), error)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Every usable vector on the strongest components, each scaled to variance 1 over the distinct vectors.

    ``vectors`` has columns ``vec_id`` and ``embedding``; others are left out.  Vectors
    that are null, empty, or hold a null or non-finite component, give no rows, nor do
    those of another length than most.  Repeated rows all return but count once in the
    statistics.  Result: ``vec_id``, ``component`` (from 1), ``n`` distinct vectors,
    ``deviation`` (sum of squares of n * x - sum, exact; NULL beyond a long), ``whitened``
    and ``explained`` (NULL where nothing varies) and ``identity_error``, how far the
    covariance of the whitened distinct vectors is from the identity.
    """
    integers = vectors.select("vec_id", as_integers(F.col("embedding"), scale).alias("x")).where("x IS NOT NULL")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit(integers, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = np.array([s & 0xFFFFFFFFFFFFFFFF for s in model.sums], dtype=np.uint64)
    mean = np.array([s / model.count for s in model.sums])
    projection = model.directions / np.sqrt(model.variances)
    found = projection.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                if not part.num_rows:
                    continue
                x = part["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, model.length)
                centred = x - mean
                # integer arithmetic wraps at 64 bits, which leaves every sum that fits a long right
                gaps = np.uint64(model.count & 0xFFFFFFFFFFFFFFFF) * x.view(np.uint64) - sums
                deviation = (gaps * gaps).sum(axis=1, dtype=np.uint64).view(np.int64)
                fits = (centred * centred).sum(axis=1) * float(model.count) ** 2 < 2.0**63
                whitened = (centred @ projection).ravel()
                rows = len(x)
                yield pa.record_batch({
                    "vec_id": part["vec_id"].take(pa.array(np.repeat(np.arange(rows), found))),
                    "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * found, model.count, dtype=np.int64)),
                    "deviation": pa.array(np.repeat(deviation, found), mask=np.repeat(~fits, found)),
                    "whitened": pa.array(whitened, mask=np.isnan(whitened)),
                    "explained": pa.array(np.tile(model.explained, rows), mask=np.isnan(np.tile(model.explained, rows))),
                    "identity_error": pa.array([model.identity_error] * (rows * found), pa.float64()),
                })

    return integers.where(F.size("x") == model.length).mapInArrow(project, schema)
