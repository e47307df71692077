"""Repetition inside texts, on texts made up for these tests."""

import random

import numpy as np

from wearspark.llm import repeated_passages


def remove(spark, rows):
    return {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_a_repeated_line_stays_once(spark):
    line = " ".join(f"w{i}" for i in range(30)) + "\n"
    other = " ".join(f"v{i}" for i in range(30)) + "\n"
    rows = [(1, line * 50 + other), (2, other + line + "new words\n" + line), (3, "one word " * 9), (4, "row row row your boat gently " * 2000), (5, "la " * 5000)]
    out = remove(spark, rows)
    assert out[1].text == line + other
    assert [tuple(x) for x in out[1].removed] == [(len(line), 50 * len(line), 1)]
    assert out[2].text == "new words\n"
    assert {x.kept_by for x in out[2].removed} == {1}
    assert out[3].text == "one word " * 9
    assert 25 <= len(out[4].text.split()) < 90
    assert out[5].text == "la " * 5000  # a line without a place to cut is one unit


def test_every_removed_word_has_an_earlier_copy_that_stays():
    """Removal never loses a run altogether, however runs of a text overlap."""
    draw = random.Random(3)
    for _ in range(200):
        parts = [" ".join(draw.choice("abcdefgh") * 2 for _ in range(draw.randint(5, 40))) + draw.choice([" ", "\n"]) for _ in range(4)]
        text = "".join(draw.choice(parts) for _ in range(30))
        runs = repeated_passages.read_runs(text, 10)
        spans = repeated_passages.repeated_spans(runs, {}, 7)
        gone = np.zeros(len(text), dtype=bool)
        for start, end, _ in spans:
            gone[start:end] = True
        first = repeated_passages.first_places(runs.digests)
        origin = np.arange(len(text))
        for at in np.flatnonzero(first < np.arange(len(first))):
            places = np.arange(max(runs.starts[at], runs.ends[first[at]]), runs.ends[at])
            origin[places] = places - runs.starts[at] + runs.starts[first[at]]
        for _ in range(40):
            origin = origin[origin]
        assert not gone[origin].any()
        assert [text[i].strip() for i in origin] == [c.strip() for c in text]
