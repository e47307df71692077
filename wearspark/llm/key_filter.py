"""A small filter in front of joins that match few rows of a large table.

Each key sets one bit of a bitmap of fixed size, which every task gets.  Rows whose bit is
not set have no partner, so their texts need not be shuffled to find that out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: Bits of the bitmap: 8 MB, whatever the number of keys.
BITS = 1 << 26
#: Bits in one value of Spark's bitmap functions.
_BUCKET_BITS = 32768


def may_match(keys: DataFrame, *columns: str) -> Callable[..., Column]:
    """A condition on as many columns of another table: true for all rows with one of the keys, and for few others."""
    place = F.pmod(F.xxhash64(*columns), F.lit(BITS)) + 1
    buckets = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")).groupBy(
        "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()  # at most BITS / 32768 rows
    found = np.zeros((BITS // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for row in buckets:
        found[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(found.ravel())

    @F.pandas_udf(BooleanType())
    def is_set(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() % BITS
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda *others: is_set(F.xxhash64(*others))
