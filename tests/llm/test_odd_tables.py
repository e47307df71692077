"""Text operators on empty tables, very long texts, and tables whose other columns have the names that operators use."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wearspark.llm import byte_pairs, packing, private_data, repeated_passages, similar_texts, text_quality, token_files


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    return text_quality.score(docs, text_quality.train(docs, labels))


OPERATORS = {
    "byte pairs": lambda docs: byte_pairs.encode(docs, tokenizer("byte_bpe_multi_50k.tiktoken")),
    "similar texts": similar_texts.keep_one_of_similar,
    "passages": repeated_passages.remove_repeats,
    "packing": lambda docs: packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1),
    "private data": lambda docs: private_data.mask(private_data.find_private_data(docs)),
    "quality": quality,
}
NAMES = ["version", "hits", "found", "y", "x", "key", "n", "root", "node", "label", "value"]


@pytest.mark.parametrize("operator", OPERATORS)
def test_other_columns_and_long_texts_survive(spark, operator):
    # made-up texts; the key in the last one is no real credential
    rows = [(1, "plain words " * 100_000), (2, "short"), (3, None), (4, ""), (5, "key " + "a" * 100 + "1" + "B" * 20 + ".")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("src").alias("source"), *[F.lit(i).alias(name) for i, name in enumerate(NAMES)])
    found = OPERATORS[operator](docs)
    assert {r.doc_id for r in found.select("doc_id").collect()} == {1, 2, 3, 4, 5}
    if operator != "packing":
        assert tuple(found.select(*NAMES).first()) == tuple(range(len(NAMES)))
    if operator == "private data":
        assert found.where("doc_id = 5").first().text == "key [SECRET]."
    assert OPERATORS[operator](docs.where("false")).count() == 0


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_letters_with_marks_are_encoded_as_the_library_does(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = ["İ.", "İ. x", "é!", "é.", "ё, й; ", "שׁ. שָ!", "ﬁ.", "Å) ḱ-", "ạ̇. b", "가. 각!"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = b"".join(bytes(p.ids) for p in pieces if p.doc_id == i)
        assert [int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4)] == [*library.encode(text, add_special_tokens=False).ids, 1]
