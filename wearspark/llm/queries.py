"""The operators of this package applied to the tables of a corpus folder.

Each function takes (spark, folder) and reads whole tables.  Tokenizer files are
found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.llm import (
    byte_pairs, license_notices, packing, page_text, private_data, repeated_passages, similar_texts, text_quality, token_files,
    vector_groups, vector_search, whitening,
)
from wearspark.session import work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files, reads them back and sums each document up."""
    path = f"{work_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens that mirror the mixture of sources."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = page_text.extract(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = private_data.find_private_data(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda x: x["kind"].isin(*private_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return docs.select(
        "doc_id", *map(count, private_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of training to measure it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = text_quality.train(docs, table(spark, folder, "labels").where(~held_out))
    return text_quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and what was removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).withColumn("n_removed", F.size("removed"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share 90 percent of their three-word shingles, for every document."""
    return similar_texts.similar_texts(table(spark, folder, "documents"), size=3, threshold="0.9")


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return vector_groups.vector_groups(table(spark, folder, "embeddings"), cosine=0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id, searched among all."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest components of all, each scaled to variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=4)


def licence_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document: where phrases stand, their labels and the best match."""
    found = license_notices.find_notices(table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda span: span["is_phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda span: span["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda span: span["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"))
