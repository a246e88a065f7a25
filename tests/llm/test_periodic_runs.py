"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

import pytest

from mercato.llm import runs

DOCS = "doc_id bigint, text string, runs string, found int"


def _plain_runs(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _looping_words(rng):
    """Made-up words of a small alphabet, with stretches that repeat."""
    words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 30))
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        words[at:at] = rng.choices("abcd", k=rng.randint(1, 6)) * rng.randint(2, 7)
    return [word.encode() for word in words]


@pytest.mark.parametrize("min_words, min_periods", [(6, 4), (2, 2), (1, 3)])
def test_runs_equal_a_plain_search(min_words, min_periods):
    rng = random.Random(min_periods)
    for _ in range(150):
        texts = [_looping_words(rng) for _ in range(rng.randint(0, 6))]
        got = runs.find_runs(texts, min_words, min_periods)
        assert got == [_plain_runs(words, min_words, min_periods) for words in texts]


def test_long_texts_take_part_whole():
    once = [b"w%d" % k for k in range(50_000)]
    assert runs.find_runs([once * 4 + [b"end"], [b"a"] * 100_000, once]) == [
        [(0, 200_000, 50_000)], [(0, 100_000, 1)], []]


def test_odd_rows_keep_their_place(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "x y " * 5), (5, "x y " * 5), (None, "so so so so so so"),
            (6, "é\u00a0é " * 6 + "end")]
    docs = spark.createDataFrame([(i, text, "old", 1) for i, text in rows], DOCS)
    found = runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "found", "runs", "collapsed"]
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two"), (5, [(0, 10, 2)], "x y"),
                   (5, [(0, 10, 2)], "x y"), (None, [(0, 6, 1)], "so"), (6, [(0, 6, 1)], "é\u00a0é end")]
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    text = "a b a b a b a b end c c c c c c stop d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    first, second = runs.run_summary(runs.periodic_runs(docs)).orderBy("doc_id").collect()
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert tuple(first) == (1, 3, 9, 6, 1, 6000, digest("0,8,2\n9,6,1\n16,6,1\n"), digest("a b end c stop d"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
