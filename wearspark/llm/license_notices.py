"""Licence notices in texts, found by voting on diagonals with SQL functions only.

Every pair of neighbouring words of every text is joined to the places where notices
have that pair.  A match votes for a diagonal: the place in the text where the notice
would begin.  Words that were added or left out move the rest of a notice to a
neighbouring diagonal, so near diagonals are merged before their votes are counted.
Notices are a short fixed list, so only matches are ever shuffled, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that count only when all their words stand together, and their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]
#: Sentences by which public licences announce themselves; most of their words are enough.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of", "gpl"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]
#: What stands between words of lower-case text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The only letter outside A-Z whose lower case is within a-z.
KELVIN_SIGN = "\u212A"


def words(text: Column) -> Column:
    """The words of a text in lower case; none for NULL.

    Letters outside A-Z change as well, which neither splits a word nor makes it equal to one of a-z.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("\u00B5")))
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def _templates(spark, phrases: list, notices: list) -> DataFrame:
    """Every pair of neighbouring words of the phrases and notices, with its place."""
    rows = []
    for number, (text, label) in enumerate([*phrases, *notices]):
        template = text.split(" ")
        for place, (first, second) in enumerate(zip(template, template[1:])):
            rows.append((first, second, number, place, len(template), number < len(phrases), label))
    return spark.createDataFrame(
        rows, "first string, second string, template int, place int, size int, is_phrase boolean, label string")


def find_notices(documents: DataFrame, least_share: float = 0.6, shift: int = 3,
                 phrases: list = PHRASES, notices: list = NOTICES) -> DataFrame:
    """The licence phrases and notices of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are left out.  Result: one
    row a document with ``doc_id``, ``n_words`` and ``spans``, an array of (start, end,
    label, is_phrase, share) in words from 0, end exclusive.  A phrase needs all its words
    in place; a notice needs ``least_share`` of its word pairs on diagonals that lie
    up to ``shift`` words apart from one to the next.  NULL and empty texts have no words
    and no spans; repeated rows return as often as they came.
    """
    spark = documents.sparkSession
    found = words(F.col("text"))
    listed = documents.select("doc_id", F.xxhash64("text").alias("key"), F.crc32(F.col("text").cast("binary")).alias("key2"),
                              F.size(found).alias("n_words"), found.alias("words"))
    # one row for each pair of words, and a first one without a pair that stands for the document
    pairs = listed.select(
        "doc_id", "key", "key2", "n_words",
        F.posexplode(F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), "words").alias("first"),
                                  F.col("words").alias("second"))).alias("at", "pair"),
    ).select("doc_id", "key", "key2", "n_words", (F.col("at") - 1).alias("at"), "pair",
             F.xxhash64("pair.first", "pair.second").alias("gram"))
    templates = _templates(spark, phrases, notices).select(
        F.xxhash64("first", "second").alias("template_gram"), F.struct("first", "second").alias("words"),
        "template", "place", "size", "is_phrase", "label")
    same = (F.col("gram") == F.col("template_gram")) & (F.col("pair") == F.col("words"))
    matched = pairs.join(F.broadcast(templates), same, "left").where("template IS NOT NULL OR at = -1")

    document = ["doc_id", "key", "key2", "n_words"]
    # repeated rows find the same places; counting each place once keeps their votes apart
    places = matched.groupBy(
        *document, "template", "size", "is_phrase", "label", (F.col("at") - F.col("place")).alias("diagonal"), "place",
    ).agg(F.count("*").alias("copies"))
    diagonals = places.groupBy(*document, "template", "size", "is_phrase", "label", "diagonal").agg(
        F.collect_list("place").alias("votes"), F.max("copies").alias("copies"))

    line = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(line) > shift)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "band", F.sum("apart").over(line)).groupBy(*document, "template", "size", "is_phrase", "label", "band").agg(
        F.array_distinct(F.flatten(F.collect_list("votes"))).alias("votes"),
        F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("votes") + 2).alias("end"),
        F.max("copies").alias("copies"))
    share = F.size("votes") / (F.col("size") - 1)
    enough = F.when(F.col("is_phrase"), share == 1).otherwise(share >= least_share)
    span = F.when(enough, F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
                                   "label", "is_phrase", share.alias("share")))
    result = merged.groupBy(*document).agg(
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"))
    return result.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "spans",
                         F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_")).drop("_")
