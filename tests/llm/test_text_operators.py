"""Text operators against brute force and round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearspark.llm import (
    byte_pairs, packing, page_text, private_data, repeated_passages, similar_texts, text_quality, token_files,
)
from wearspark.llm.key_filter import may_match

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "line\n\nbreaks \n x", "it's 12,5% — é🙂中", "x" * 9000, "ab " * 4000, "<|endoftext|> 's 's't"]
DOCS = "doc_id long, text string, source string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def docs(spark):
    rows = [(i, t, "a" if i % 3 else None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (3, "a", "a"), (None, "no id", "b")], DOCS)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, path), path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_token_files_return_every_document_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows]).tolist()[:-1]]
    for r in rows[1:]:
        assert r.ids == [*library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("shares", [None, {"a": 3.0, "b": 1.0}])
def test_packing_places_each_token_once(docs, shares):
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1, sequence=64, window=256, shares=shares)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    places = [r.sequence_id * 64 + r.offset for r in rows]
    assert places == [0, *np.cumsum([r.length for r in rows]).tolist()[:-1]]
    assert all(r.offset + r.length <= 64 and len(r.ids) == 4 * r.length for r in rows)
    assert sum(r.length for r in rows if r.doc_id == 8) == next(r.doc_tokens for r in rows if r.doc_id == 8)


def test_packing_keeps_a_rare_source_in_large_pieces(spark):
    rows = [*((i, "common words " * 100, "common") for i in range(200)), (900, "few words " * 150, "rare"), (901, "one", "rarest")]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), tokenizer("word_bpe_49k.json"), end_id=1, sequence=64, window=256).collect()
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in pieces)
    assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places]).tolist()[:-1]]
    rare = [r for r in pieces if r.doc_id == 900]
    assert sum(r.length for r in rare) == rare[0].doc_tokens > 256
    assert len(rare) <= 2 * (rare[0].doc_tokens // 64 + 1)
    assert max(r.sequence_id for r in rare) - min(r.sequence_id for r in rare) > 100


def test_packing_of_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], DOCS), tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_page_text_keeps_the_article_alone(spark):
    words = "word " * 40
    html = (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>menu</a></nav><article><h1>Title</h1>"
            f"<p>Fish &amp;\n chips<p>{words}</article><div class='comments'><p>{words}</p></div><footer>end</footer>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == {1: f"Title\n\nFish & chips\n\n{words.strip()}", 2: "", 3: ""}


def brute_force_groups(rows, size, threshold):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((doc, len(s), min(d for (d, _), h in zip(rows, group, strict=True) if h == g))
                  for (doc, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_similar_texts_equal_brute_force(spark, size, threshold):
    rng, rows = random.Random(4), [(900, None), (901, ""), (902, " \n")]
    for _ in range(15):
        base = [f"w{rng.randrange(30)}" for _ in range(rng.choice([1, 2, 4, 9, 25, 60]))]
        for _ in range(8):
            words = [w if rng.random() > 0.02 else "new" for w in base]
            rows.append((len(rows) * 7 % 811, " ".join(words)))
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), size, threshold)
    assert sorted(map(tuple, found.collect())) == brute_force_groups(rows, size, Fraction(threshold))


def test_long_texts_with_single_common_phrases_form_no_clusters(spark):
    rng = random.Random(6)
    phrases = [" ".join(f"p{i}w{j}" for j in range(40)) for i in range(1500)] * 2
    rng.shuffle(phrases)
    rows = [(i, " ".join(phrases[i::30])) for i in range(30)]
    docs = spark.createDataFrame([*rows, (30, f"{rows[0][1]} more")], "doc_id long, text string")
    clusters = similar_texts._clusters(docs, 3, Fraction("0.9")).collect()
    assert len(clusters) == 2 and len({r.root for r in clusters}) == 1


def test_a_near_copy_without_id_connects_others(spark):
    words = [f"w{i}" for i in range(200)]
    middle = [*words[:-15], *(f"x{i}" for i in range(15))]
    last = [*(f"y{i}" for i in range(15)), *middle[15:]]
    rows = [(1, " ".join(words)), (None, " ".join(middle)), (None, " ".join(middle)), (2, " ".join(last))]
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 5, "0.8").collect()
    assert [r.component_id for r in found] == [1] * 4


def test_one_row_of_each_group_of_copies_stays(spark):
    copy, other, third = ("".join(f"{c}{i} " for i in range(40)) for c in "abc")
    rows = [(1, copy), (2, copy), (2, other), (3, third), (3, third), (None, copy), (None, "alone"), (None, "alone"), (4, None), (5, "")]
    kept = similar_texts.keep_one_of_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, copy), (2, other), (3, third), (None, "alone"), (4, None), (5, "")], key=str)


def test_a_pasted_passage_stays_in_the_first_document(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passage, clean = words(70), words(90)
    rows = [(1, f"{words(20)} {passage} {words(9)}"), (2, f"{words(15)} é {passage} {words(30)}"), (3, clean), (4, None), (None, passage)]
    out = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].text for i in (1, 3, 4, None)] == [rows[0][1], clean, None, passage]
    (span,) = out[2].removed
    assert span.kept_by == 1 and len(rows[1][1][span.start:span.end].split()) > 40
    assert out[2].text == rows[1][1][:span.start] + rows[1][1][span.end:]


def test_lines_known_from_different_documents_are_no_passage(spark):
    rng = random.Random(9)
    line = lambda n=8: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    lines = [line() for _ in range(12)]
    rows = [*((i, f"{line()}\n{x}\n{line()}") for i, x in enumerate(lines)), (50, "\n".join(lines)), (51, "\n".join(lines[::-1]))]
    out = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == dict(rows)


def test_every_unit_of_a_repeated_run_is_removed(spark):
    rng = random.Random(10)
    line = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passage = "\n".join(line(n) for n in (3, 3, 3, 3, 3, 3, 3, 3, 1, 1, 1))
    rows = [(1, f"{line(9)}\n{passage}\n{line(9)}"), (2, f"{line(3)}\n{passage}\n{line(3)}")]
    out = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].text == rows[0][1] and out[2].text == rows[1][1].replace(passage + "\n", "")


#: The plain patterns of the base kinds.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) < 256 for x in value.split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]
    return {(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(kind, m[0])}


def test_private_data_holds_all_base_spans_and_masks_them(spark):
    # invented addresses and numbers, glued together at random
    rng, parts = random.Random(2), ["a@b.c", "_%@q-1.com", "@", ".", "4111 1111 1111 1111", "+1 (555) 555-7713", "1.2.3.4", "255.1.1.256", "7", " ", "é🙂", "-"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(300)] + [(900, None), (901, "9" * 5000), (902, "a@b.cc " * 700)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = {r.doc_id: r.text for r in private_data.mask(found).collect()}
    for r in found.collect():
        assert {(s.kind, s.start, s.end) for s in r.spans if s.kind in PLAIN} == plain_spans(r.text)
    assert masked[902] == "[EMAIL] " * 700 and masked[900] is None


def test_keys_and_numbers_at_the_end_of_a_sentence_are_candidates(spark):
    # made-up keys and numbers
    key, number = "Zx81kQ27vLm40pRt", "123456789"
    rows = [(f"It is {key}.", {key}), (f"It is {number}. Or {number}- no", {number}), ("k1" * 400, {"k1" * 400}),
            (f"{number}.5 {number}-x {key}.py", set())]
    found = private_data.candidates(spark.createDataFrame([(t,) for t, _ in rows], "text string")).collect()
    assert {r.text: {x.value for x in r.found if x.kind in private_data.ADDED_KINDS} for r in found} == dict(rows)


def test_quality_separates_unseen_texts(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["the", "of", "river", "stone", "light."]) for _ in range(40))
    rows = [(i, good() if i % 2 else good().upper().replace(" ", "!! "), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = text_quality.train(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in text_quality.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 400))
    assert 0 <= model.score(text_quality.text_features(None)) <= 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_chunks_encode_odd_texts_like_the_library(name):
    import random

    from tokenizers import Tokenizer

    from wearspark.llm.token_streams import _library_encoder

    library = Tokenizer.from_file(tokenizer(name))
    library.encode_special_tokens = True
    encoder = _library_encoder(library.to_str())
    encoder.limit = 2000  # so that older chunks are forgotten on the way
    pick = random.Random(5)
    signs = [*"abXY1.,'’ \n\r\t \x85\x1c-_Éİéßÿ́̇|Σσ中　א", " ", " ", "'s", "\n\n", "a\nb", ".\nThe", "word"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 14))) for _ in range(20000)]
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    found = [x for at in range(0, len(texts), 500) for x in encoder.encode(texts[at:at + 500])]
    assert [list(memoryview(x).cast("I")) for x in found] == expected


def test_only_texts_in_clusters_are_shuffled_to_the_joins(spark):
    rows = [(i, f"text {i} of a table that has many of them") for i in range(2000)] + [(None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    keys = docs.where("doc_id < 20 or doc_id is null").selectExpr("doc_id as id", "version as of")
    asked = docs.where(may_match(keys, "id", "of")("doc_id", "version"))
    assert asked.join(keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))).count() == 22
    assert asked.count() < 30
    assert docs.where(may_match(keys.where("false"), "id", "of")("doc_id", "version")).count() == 0
