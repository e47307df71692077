"""Token ids of documents as ORC files.

ORC stores each stripe's ids with integer run-length encoding and keeps row
indexes and a Bloom filter on doc_id, so a reader takes stripes in parallel and
skips those that cannot hold the document it asks for.  The files follow
ascending doc_id.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wearspark.llm.token_streams import part_starts, token_stream


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      stripe_bytes: int = 64 << 20, index_rows: int = 1000) -> None:
    """Encode every document and write doc_id, part, before, n_tokens and ids to a new ORC folder.

    ``end_id`` follows each document.  Null texts count as empty and give the end id
    alone.  Documents with a null doc_id come first; repeated ones stay separate rows.
    """
    stream = token_stream(docs, tokenizer_path, end_id).drop("queue")
    (stream.write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", str(index_rows))
     .option("orc.stripe.size", str(stripe_bytes)).option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one in ascending doc_id.  A
    filter on doc_id reaches the files and prunes stripes.
    """
    files = spark.read.schema("doc_id long, part int, before long, n_tokens int, ids array<int>").orc(path)
    # one row for each written file, so this side stays small whatever the corpus size
    starts = F.broadcast(part_starts(files.select(F.lit(None).cast("string").alias("queue"), "part", "n_tokens"))
                         .select("part", "part_start"))
    return files.join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))
