"""Licence phrases and notices against a plain search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from wearspark.llm.license_notices import NOTICES, PHRASES, find_notices
from wearspark.llm.queries import licence_phrases

SCHEMA = "doc_id long, text string, label string, spans int"


def plain_phrases(text: str | None) -> tuple[int, list]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in PHRASES:
        part = phrase.split(" ")
        found += [(at, at + len(part), label) for at in range(len(words)) if words[at:at + len(part)] == part]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search(spark):
    random.seed(12)
    parts = ["cc", "BY", "by", "general", "Public", "license", "all", "rights", "Reserved", "é", "İ", "K", "ſ", "byK", "x1"]
    texts = ["".join(random.choice(parts) + random.choice([" ", "-", "\n", ".\x00", "[", "{", ""]) for _ in range(random.randint(0, 60)))
             for _ in range(400)]
    texts += [None, "", " ", "cc", "CC by", "-cc by-", "word " * 50_000 + "all rights reserved", "cc by " * 3000]
    texts += texts[:3]
    rows = [(i if i % 50 else None, text, "x", 1) for i, text in enumerate(texts)]
    found = find_notices(spark.createDataFrame([*rows, rows[1], rows[1]], SCHEMA)).collect()
    expected = [(r[0], *plain_phrases(r[1])) for r in [*rows, rows[1], rows[1]]]
    own = [(r.doc_id, r.n_words, sorted((s.start, s.end, s.label) for s in r.spans if s.is_phrase)) for r in found]
    assert sorted(map(str, own)) == sorted(map(str, expected))


def test_notices_survive_added_and_missing_words(spark):
    apache = NOTICES[0][0]
    texts = [apache, "Licensed under the well known Apache License, Version 2.0!", "licensed under apache license version 2 0",
             "the version under licensed 2 license 0 apache", "licensed under protest", " ".join(["filler", apache] * 3)]
    rows = {r.doc_id: r.spans for r in find_notices(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [[s.label for s in rows[i]] for i in range(6)] == [["apache"], ["apache"], ["apache"], [], [], ["apache"] * 3]
    assert [(s.start, s.end, s.share) for s in rows[0]] == [(0, 8, 1.0)] and (rows[1][0].start, rows[1][0].end) == (0, 10)


def test_query_of_an_empty_and_a_small_folder(spark, tmp_path):
    table = spark.createDataFrame([(1, "All rights reserved. CC BY, cc by", "", 0), (2, "none", "", 0)], SCHEMA)
    table.write.parquet(str(tmp_path / "small/documents.parquet"))
    table.where("false").write.parquet(str(tmp_path / "empty/documents.parquet"))
    assert licence_phrases(spark, str(tmp_path / "empty")).count() == 0
    rows = sorted(tuple(r) for r in licence_phrases(spark, str(tmp_path / "small")).collect())
    assert rows == [(1, 7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0), (2, 1, 0, None, None, "", "", 0.0)]
