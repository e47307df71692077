"""Token ids of documents laid end to end in a fixed order.

The documents are dealt to range partitions, so the order holds across
partitions as well.  Each partition counts its own tokens as it encodes them;
where a document starts in the whole stream follows from those counts and the
totals of the partitions before it, one small row each.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.llm.batches import remembered, small_batches
from wearspark.llm.chunks import ChunkEncoder
from wearspark.session import work_dir

if TYPE_CHECKING:
    from tokenizers import Tokenizer


def written(table: DataFrame) -> DataFrame:
    """The table, written once to the session's shared work folder and read back."""
    spark = table.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


#: Letters that no neighbour changes when a text is normalised, with the space in front of a word.
_PLAIN_WORD = re.compile("[ A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff][A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


class _Spelling(dict):
    """How a tokenizer spells each character before it merges; filled on first use, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = chr(code)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer:
            text = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self[code] = text
        return text


def _library_encoder(definition: str) -> ChunkEncoder:
    """An encoder that asks the tokenizers library for new chunks.

    Most new chunks are plain words.  They go straight to the library's merges, which
    takes half the time, if the tokenizer keeps words whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    merge, spelling = tokenizer.model.tokenize, _Spelling(tokenizer)

    def encode_any(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode_word(word: str) -> bytes:
        return array("I", [token.id for token in merge(word.translate(spelling))]).tobytes()

    def encode_new(texts: list[str]) -> list[bytes]:
        words = list(map(_PLAIN_WORD.fullmatch, texts))
        others = iter(encode_any([x for x, word in zip(texts, words, strict=True) if not word]))
        return [encode_word(x) if word else next(others) for x, word in zip(texts, words, strict=True)]

    samples = ["plain", " word", "camelCase", " UPPERCase", "\u00c9t\u00e9", " na\u00efveT\u00c9", "aVeryLongWordOfManyParts", " stra\u00dfe"]
    whole_words = [encode_word(x) for x in samples] == encode_any(samples)
    whole, start, line, end = encode_any(["a.\nb", "a.", "\n", "b"])
    return ChunkEncoder(encode_new if whole_words else encode_any, spaced=encode_any([" a"]) != encode_any(["a"]),
                        line=line if whole == start + line + end else None)


def token_stream(docs: DataFrame, tokenizer_path: str, end_id: int, queue: str | None = None,
                 remember: int = 200_000) -> DataFrame:
    """Encode documents in ascending doc_id order, an end id after each.

    ``remember`` bounds the chunks in each memory of a worker; fewer take less space and more
    time.  ``queue`` names a column whose values each have a stream of their own.  Returns
    doc_id, queue (null without one), part, before (tokens of the same queue earlier
    in the same part), n_tokens and ids.  A null text is an empty one; documents with
    the same doc_id follow each other by the hash of their text, so one repeated id
    never has to fit into one partition.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    key = hashlib.sha256(definition.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = remembered(key, lambda: _library_encoder(shared.value))
        encoder.limit = remember
        end = np.array([end_id], dtype="<u4").tobytes()
        last, total = None, 0
        for batch in small_batches(batches):
            ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int32)
            before = []
            for name, n in zip(batch["queue"].to_pylist(), sizes.tolist(), strict=True):
                if name != last:
                    last, total = name, 0
                before.append(total)
                total += n
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype="<i4"))
            columns = [batch["doc_id"], batch["queue"], pa.array(np.full(len(ids), part, dtype=np.int32)),
                       pa.array(before, pa.int64()), pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "queue", "part", "before", "n_tokens", "ids"])

    order = ["queue", "doc_id", "spread"]
    rows = docs.select("doc_id", (F.col(queue).cast("string") if queue else F.lit(None).cast("string")).alias("queue"),
                       F.xxhash64("text").alias("spread"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange(*(order if queue else order[1:])).sortWithinPartitions(*order, "text")
    return dealt.select("doc_id", "queue", "text").mapInArrow(
        encode, "doc_id long, queue string, part int, before long, n_tokens int, ids array<int>")


def part_starts(stream: DataFrame) -> DataFrame:
    """Tokens of each queue before each part: queue, part, n_tokens and part_start.

    One row for each partition and queue in it, however many documents there are.
    """
    totals = stream.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("part_start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
