"""Prepare a document table for training: filter, de-duplicate, mask and pack.

Each stage is a function of (spark, docs, folder): ``docs`` holds the documents the
stage before it kept, ``folder`` the other tables.  ``run`` writes each stage's
result to the session's shared work folder and hands the written table on, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.llm import packing, private_data, repeated_passages, similar_texts, text_quality
from wearspark.llm.queries import table, tokenizer_file
from wearspark.llm.token_streams import written

#: Documents below this probability of being good text are dropped.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = text_quality.train(docs, table(spark, folder, "labels"))
    return text_quality.score(docs, model, out="_quality").where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return similar_texts.keep_one_of_similar(docs, size=5, threshold="0.8")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of a text that an earlier document has as well."""
    return _with_length(repeated_passages.remove_repeats(docs), docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_length(private_data.mask(private_data.find_private_data(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences that mirror the mixture of sources."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, remember=100_000)


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", remove_repeated_passages),
    ("PII", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
