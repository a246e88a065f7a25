"""Ranked search against a version that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def _plain_ranking(docs, queries, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    full = [counts for _, counts in counted if counts]
    total = sum(counts.total() for counts in full)
    df = Counter(term for counts in full for term in counts)
    rows = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, counts in counted:
            slow = 8 * (100 - 75 + 75 * counts.total() * len(full) // total)
            score = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + slow)) for term in _terms(text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, found[3], -found[0]) for rank, found in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def _made_up_text(rng, words):
    """Words of very different frequency, some in capitals, with signs between them."""
    return "".join(rng.choice(["W%d", "w%d", "é%d"]) % int(rng.paretovariate(0.7)) + rng.choice([" ", ", ", "_", "\n"])
                   for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    docs = [(k, _made_up_text(rng, rng.choice([1, 5, 40, 400]))) for k in range(600)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "-- ?"), (5, docs[9][1]), (5, docs[9][1]), (None, docs[11][1])]
    queries = [(k, _made_up_text(rng, 12)) for k in range(20)]
    queries += [(50, docs[7][1]), (51, docs[9][1]), (52, None), (53, "nowhere"), (54, docs[11][1]), (54, docs[11][1])]
    return docs, queries


def _ranked(spark, docs, queries, k=10):
    found = search.rank_documents(
        spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id bigint, text string, query int").repartition(3),
        spark.createDataFrame([(*query, 1) for query in queries], "item_id bigint, text string, term int"), k)
    return sorted(map(tuple, found.collect()), key=repr)


def test_ranking_equals_scoring_everything(spark, rows):
    assert _ranked(spark, *rows) == _plain_ranking(*rows, 10)


def test_portions_and_shuffled_joins_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 100)
    monkeypatch.setattr(search, "BROADCAST_ROWS", 0)
    docs, queries = rows[0], rows[1][-12:]
    assert _ranked(spark, docs, queries, 3) == _plain_ranking(docs, queries, 3)


def test_empty_tables_give_no_rows(spark, rows):
    assert _ranked(spark, [], rows[1]) == []
    assert _ranked(spark, rows[0], []) == []
    assert _ranked(spark, [(1, None)], rows[1]) == []


def test_bounds_are_never_below_the_score():
    rng = random.Random(5)
    counted = [Counter(search.terms_of(_made_up_text(rng, rng.choice([3, 60, 900])).encode())) for _ in range(200)]
    words = sum(counts.total() for counts in counted)
    searched = search.Searched([{term: rng.randint(0, 9000) for term in rng.choice(counted)} for _ in range(20)], 200, words)
    hashes, weights = searched.matrix()
    names = list(dict.fromkeys(term for counts in counted for term in counts))
    width = search.BITS_PER_ENTRY * max(map(search._entries, counted))
    block = {"width": width, "lengths": [c.total() for c in counted], "most": [max(c.values()) for c in counted],
             "slices": search.bit_slices(counted, dict(zip(names, search.term_hashes(names).tolist())), width)}
    bounds = search.upper_bounds(hashes, weights, 200, words, block)
    exact = np.array([[searched.score(query, counts) for counts in counted] for query in range(20)])
    assert (bounds >= exact).all()
    assert np.median(bounds[exact > 0] / exact[exact > 0]) < 1.2
