"""The corpus operators on small rows that the tests build, odd rows included."""

import itertools
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mercato.llm import chat, decontamination, html_text, licences, packing, quality, sharding, simhash, spans, toxicity

DOCS = "doc_id bigint, text string, lang string"


def _words(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


def _text(seed, n=60):
    return " ".join(_words(seed, n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en") for i, text in rows], DOCS)


#: Null and empty texts, white space only, a long text, repeated rows, repeated and null ids.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, _text(1, 30_000)), (5, _text(2)), (5, _text(2)), (5, _text(3)), (None, _text(4)),
       (None, None)]


# SimHash

def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_count():
    for text in (None, "", "one", "a b c", "A b C d e", _text(5), "x y " * 50, "é Ä b c d e"):
        assert simhash.fingerprint(text.encode() if text else None) == _plain_fingerprint(text)


def test_links_match_all_pairs(spark):
    rng = random.Random(1)
    centre = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centre for k in range(7) for _ in range(4)}
    want = {frozenset(p) for p in itertools.combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 4}
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")).collect()
    got = [frozenset((r.low % 2**64, r.high % 2**64)) for r in found]
    assert len(got) == len(set(got)) and set(got) == want


def test_near_duplicate_groups_of_odd_rows(spark):
    found = simhash.near_duplicates(_docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r.component_id for r in found if r.fingerprint == 0} == {1}
    kept = simhash.first_of_group(_docs(spark, ODD))
    assert kept.columns == ["doc_id", "text", "lang"] and kept.count() == 5
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


# Quality

def test_text_statistics():
    text = "a b c d e f\n a b c d e f\n\n#x <y> é\n#x <y> é\n"
    assert quality.text_statistics(text.encode()) == (18, 24, 6, 1, 12)
    words = text.encode().split()
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    assert quality.repeated_words(words) == len(covered)


def test_quality_rules_learn_labels(spark):
    good = [(i, _text(i, 40)) for i in range(60)]
    bad = [(100 + i, " ".join(w + "%%%" for w in _words(200 + i, 40))) for i in range(60)]
    docs = _docs(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs.where("doc_id % 4 != 0"), labels)
    clashing = docs.withColumn("kept", F.lit("old")).withColumn("n_words", F.lit("old"))
    found = quality.quality_rules(clashing, model).collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, _ in good}
    odd = quality.quality_rules(_docs(spark, ODD), model)
    assert odd.count() == len(ODD) and odd.where("text is null and not base_failed").count() == 0
    assert quality.fit_quality_model(docs, labels.limit(0)) is None


# Toxicity

def test_disguised_words_are_restored():
    model = toxicity.letter_model(np.bincount(toxicity.letter_trigrams(" ".join(
        ["idiot", "moron", "loser", "station", "riot", "idea", "the", "those"] * 20)), minlength=toxicity._SIZE**3).astype(float))
    restorer = toxicity.Restorer(model)
    for disguised, plain in (("1d10t", "idiot"), ("m0r0n!", "moron"), ("iiidiooot", "idiot"), ("l.o.s.e.r", "loser"),
                             ("LO$ER", "loser")):
        assert plain in restorer.words(disguised)
    assert "idiot" in restorer.text_words("you i d i o t there")
    assert restorer.words("those") == ("those",)
    # Made-up disguises: letters written twice, and several words spaced out alike.
    for disguised in ("idioot", "iddiot", "1dioot"):
        assert "idiot" in restorer.words(disguised)
    assert "idiot" in restorer.text_words("t h e i d i o t")
    assert "moron" in restorer.text_words("t h o s e m o r o n")
    for gap in ("  ", "\t", "\n"):
        assert "idiot" in restorer.text_words("you " + gap.join("idiot"))


def test_restored_word_is_the_likeliest_of_all_paths():
    model = toxicity.letter_model(np.bincount(toxicity.letter_trigrams(
        "bully billy idiot little letter loser good glossy " * 9), minlength=toxicity._SIZE**3).astype(float))
    rng = random.Random(5)

    def likelihood(word, cost):
        return cost + model.ravel()[toxicity.letter_trigrams(word)].sum()

    # Made-up disguises.
    for _ in range(300):
        token = "".join(rng.choice("bilo1!06s$.t") * rng.choice((1, 1, 2, 3)) for _ in range(rng.randint(1, 6)))
        for doubling in (None, *toxicity.DOUBLING):
            runs = [toxicity.sign_spellings(run[0], len(list(run[1])), doubling) for run in itertools.groupby(token)]
            paths = [("".join(s for s, _ in path), sum(c for _, c in path)) for path in itertools.product(*filter(None, runs))]
            word = toxicity.restore(token, model, doubling=doubling)
            costs = [cost for spelling, cost in paths if spelling == word]
            assert max(likelihood(*path) for path in paths) == pytest.approx(likelihood(word, max(costs)), abs=1e-3)


def test_search_for_suspects_misses_no_telling_term():
    rng = random.Random(6)
    model = toxicity.letter_model(np.bincount(toxicity.letter_trigrams("idiot bully loser ass " * 9),
                                              minlength=toxicity._SIZE**3).astype(float))
    terms = ["idiot", "idio*", "bull*", "loser", "as", "s"]
    # Made-up disguises in made-up texts; a term in other letters, too.
    texts = ["".join(rng.choice("idotlserbu106!$@.-_*( ") for _ in range(60)) for _ in range(500)]
    texts += ["x!idiot", "$idiot", "_idiot", "(a)(idiot)", "is so ass", "\u0142idiot", "İdiot", "", " ", "\ud800 idiot", "바보 x"]
    for more in ([], ["바보"]):
        scorer = toxicity.ToxicityModel(toxicity.Restorer(model), {term: 1.0 for term in terms + more}, -1.0)
        for text in texts:
            every = {term for token in scorer.restorer.tokens(text) for term in scorer._token_terms(token)}
            assert every <= scorer.found_terms(text).keys()
    assert "idiot" in scorer.found_terms("you id iot") and "바보" in scorer.found_terms("x 바보!")
    assert not scorer.found_terms("bid iota")


def test_toxicity_learns_terms(spark):
    clean = [(i, _text(i, 30)) for i in range(80)]
    toxic = [(100 + i, _text(500 + i, 20) + " zonkhead " + _text(700 + i, 10)) for i in range(40)]
    docs = _docs(spark, clean + toxic)
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs, labels)
    # Made-up insults in plain and disguised form.
    fresh = _docs(spark, [(1, _text(900)), (2, _text(901) + " Zonkhead!"), (3, "z0nkhe4d " + _text(902)), *ODD])
    scores = fresh.select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert [r.s >= 0.5 for r in scores[:3]] == [False, True, True]
    assert all(0 <= r.s < 0.5 for r in scores[3:])
    without = toxicity.fit_toxicity_model(docs, labels.limit(0))
    assert 0 <= without.score("anything") <= 1


# HTML

def test_layout_of_visible_text():
    page = """<title>T</title><p>One<p>Two <b>x</b><ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>
      <table><tr><th>Name<th>Qty<tr><td>Apple<td>10</table><span style="color:red; display: none">no</span>
      <script>if (a < b) {}</script><pre>  k\n   p</pre>end&amp;<br>x<div hidden>h</div>"""
    assert html_text.visible_text(page) == (
        "One\n\nTwo x\n\n- a\n- b\n  3. c\n  4. d\n\nName   Qty\nApple  10\n\n  k\n   p\n\nend&\nx")


def test_forms_formulas_drawings_and_loose_table_text_are_shown():
    for page, text in (
            ("<textarea>my  note</textarea>", "my  note"),
            ("Size <select><option>S<option selected>M<option>L</select> only", "Size M only"),
            ("<select multiple><option>S<option>M</select>", "S\nM"),
            ("so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math>", "so x=1/2"),
            ("<svg><title>t</title><text>North</text><text>South</text></svg>", "North South"),
            ("<table>loose <b>text</b><tr>more<td>a<td>b</table>", "loose textmore\na  b")):
        assert html_text.visible_text(page) == text


@pytest.mark.parametrize("page", [None, "", "<", "</p></td>", "<div>" * 5000 + "deep", "<table><tr>", "<li>x", "a &#0; b"])
def test_odd_pages(page):
    text = html_text.visible_text(page)
    assert isinstance(text, str) and "<div" not in text


# Chat

#: Conversations made up for the test, with control strings in roles and texts.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "user", "there <|end|>"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 3, "assistant", None), (2, 0, "assistant", r"<\|turn|> <\\|x <|next|>"), (2, 0, "assistant", "<"), (3, 5, None, "|>"),
    (None, None, "user<|text|>", ""), (4, 1, "user", "line\nbreak"), (4, 0, "assistant", "x" * 100_000),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    formatted = chat.format_conversations(turns)
    rows = formatted.select("conversation", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.trained_text(F.col("segments")).alias("trained"), "segments").collect()
    assert {r.conversation for r in rows} == {1, 2, 3, 4, None}
    for r in rows:
        own = sorted(((t or 0, role or "", text or "") for c, t, role, text in TURNS if c == r.conversation))
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        assert r.trained == "".join(text for _, role, text in own if role == "assistant")
        assert r.formatted == "".join(s.text for s in r.segments)
        assert "</s>" not in r.formatted and "[INST]" not in r.formatted
    first = next(r for r in rows if r.conversation == 1)
    assert first.formatted.count("<|turn|>") == 2


# Sharding

def test_shards_are_gapless_and_stable(spark):
    docs = _docs(spark, [(i % 500, _text(i % 7, 5)) for i in range(1500)]).unionByName(_docs(spark, ODD))
    sharded = sharding.shuffle_into_shards(docs.withColumn("slot", F.lit("old")), "doc_id", 7, F.lit(20), bucket_bytes=1000)
    rows = sharded.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    grown = docs.select(sharding.shard_of(F.col("doc_id"), 7).alias("a"), sharding.shard_of(F.col("doc_id"), 8).alias("b"))
    assert {(r.b if r.a != r.b else 7) for r in grown.collect()} == {7}


# Benchmark passages

def test_benchmark_passages_match_brute_force(spark):
    items = [(k, _text(1000 + k, 15 + k)) for k in range(8)] + [(90, None), (91, ""), (92, "two words")]
    changed = _words(1003, 18)
    changed[0] = "other"
    rows = [(1, _text(1) + " " + items[2][1] + " " + _text(2)), (2, _text(3)), (3, " ".join(changed) + " " + _text(4)),
            (4, items[5][1].upper()), (5, " ".join(items[6][1].split()[:10]) + " " + _text(5)), *ODD]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def similar(text, item):
        shingles = lambda words: Counter(zip(*(words[i:] for i in range(5))))
        words, wanted = (text or "").lower().split(), item.lower().split()
        return any(decontamination.weighted_similarity(shingles(words[i : i + len(wanted)]), shingles(wanted)) >= 0.8
                   for i in range(max(1, len(words) - len(wanted) + 1)))

    want = sorted((i or 0, k) for i, text in rows if text is None or len(text) < 10_000 for k, item in items[:8] if similar(text, item))
    for pass_bytes in (1 << 20, 300):
        found = decontamination.benchmark_passages(_docs(spark, rows), benchmark, pass_bytes)
        assert sorted((r.doc_id or 0, p.item_id) for r in found.collect() for p in r.passages) == want
    assert (1, 2) in want and (3, 3) in want and not any(k == 6 for _, k in want)
    for pass_bytes in (1 << 20, 300):
        clean = decontamination.without_benchmark_passages(_docs(spark, rows), benchmark, pass_bytes)
        assert clean.columns == ["doc_id", "text", "lang"] and clean.count() == len(rows) - 3


def test_passes_search_with_one_index_each(spark):
    items = spark.createDataFrame([(k, _text(1000 + k, 20)) for k in range(12)], "item_id bigint, text string")
    # Copies of a text, and columns named like those that the search makes.
    both = f"{_text(1002, 20)} {_text(1)} {_text(1009, 20)}"
    docs = _docs(spark, [(1, both), (1, both), (2, both), (3, None)]).withColumn("digest", F.lit("d")).withColumn("found", F.lit(1))
    found = decontamination.benchmark_passages(docs, items, 400)
    assert found.columns == ["doc_id", "text", "lang", "digest", "found", "passages"]
    assert sorted((r.doc_id, [p.item_id for p in r.passages]) for r in found.collect()) == [
        (1, [2, 9]), (1, [2, 9]), (2, [2, 9]), (3, [])]
    # The last plan only reads what the passes stored.
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()


def test_short_items_reject_only_texts_that_consist_of_them(spark):
    items = spark.createDataFrame([(1, "the"), (2, "New York")], "item_id bigint, text string")
    docs = _docs(spark, [(1, "the cat sat in New York"), (2, " The\n"), (3, "new \t york"), (4, ""), (5, None)])
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, items).collect()} == {1, 4, 5}


def test_short_benchmark_items_are_found_inside_texts():
    index = decontamination.ItemIndex.of([(0, b"two words"), (1, b"Name the capital city"), (2, b"two others")])
    assert index.search(b"here are two words, or two  Words and name the capital city two words") == [
        (0, 5, 2, 1.0), (1, 8, 4, 1.0)]
    assert index.search(b"two words") == [(0, 0, 2, 1.0)] and index.search(b"two") == []


# Packing

def test_boundaries_need_the_least_padding():
    rng = random.Random(3)
    for _ in range(20):
        histogram = {rng.randint(0, 60): rng.randint(1, 9) for _ in range(9)}
        padding = lambda bounds: sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())
        best = min(padding([*c, max(histogram)]) for k in range(3) for c in itertools.combinations(histogram, k))
        assert padding(packing.optimal_boundaries(histogram, 3)) == best
    assert packing.optimal_boundaries({}, 4) == []


def test_packing_keeps_every_token(spark):
    docs = spark.createDataFrame([(i, i * 37 % 900) for i in range(300)] + [(None, 0), (7, 5000)], "doc_id bigint, n bigint")
    packed = packing.pack(packing.sequences(docs, F.col("n"), 256), 4, 1024, 256).collect()
    assert sum(r.length for r in packed) == docs.agg(F.sum("n")).first()[0]
    assert all(0 <= r.length <= r.bucket_length and r.padding == r.bucket_length - r.length for r in packed)
    sizes = Counter((r.bucket_length, r.batch) for r in packed)
    assert all(length * n <= 1024 for (length, _), n in sizes.items())
    for bucket in {b for b, _ in sizes}:
        full = max(1, 1024 // max(1, bucket))
        assert sum(n < full for (b, _), n in sizes.items() if b == bucket) <= 1
    assert packing.pack(packing.sequences(docs.limit(0), F.col("n"))).count() == 0


# Repeated passages

def test_sentences_join_to_the_text():
    for text in ("", "\n\n", "One. Two! v1.2 is www.a.b\nThree?  \r\n", "no end", "a.b.", "Wait... what?! Yes."):
        assert b"".join(spans.sentences(text.encode())) == text.encode()
    assert spans.sentences(b"One 1.5 x. Two!\nThree") == [b"One 1.5 x. ", b"Two!\n", b"Three"]


def test_repeated_passages_stay_once(spark):
    passage = " ".join(" ".join(_words(50 + k, 12)).capitalize() + "." for k in range(5))
    own = {i: [_text(60 + i, 20) + ".", _text(80 + i, 20) + "."] for i in range(4)}
    rows = [(i, f"{a} {passage} {b}") for i, (a, b) in own.items() if i < 3] + [(3, " ".join(own[3]))]
    found = spans.remove_repeated_passages(_docs(spark, rows + [(10, None), (11, ""), (12, passage), (12, passage), (None, passage)]))
    got = sorted(((-1 if r.doc_id is None else r.doc_id), (r.text or "").split(), r.text is None) for r in found.collect())
    texts = {i: words for i, words, _ in got}
    # A null id comes first, so its copy of the passage is the one that stays.
    assert texts[-1] == passage.split() and texts[12] == []
    assert all(texts[i] == " ".join(own[i]).split() for i in range(4))
    assert [(i, gone) for i, _, gone in got if i >= 10] == [(10, True), (11, False), (12, False), (12, False)]


def test_short_last_sentences_of_a_passage_go_too(spark):
    # Made-up sentences; the last two hold fewer words than a run needs.
    passage = " ".join(" ".join(_words(150 + k, n)) + "." for k, n in enumerate((12, 9, 4, 3)))
    rows = [(i, f"{_text(160 + i, 20)}. {passage} {_text(170 + i, 20)}.") for i in range(2)]
    texts = {r.doc_id: r.text for r in spans.remove_repeated_passages(_docs(spark, rows)).collect()}
    assert texts[0] == rows[0][1]
    assert texts[1].split() == f"{_text(161, 20)}. {_text(171, 20)}.".split()


def test_passages_inside_one_sentence_are_found(spark):
    # Made-up words: one whole sentence, and a passage in the middle of texts without any sentence marks.
    line, middle = _text(180, 51), _words(181, 60)
    rows = [(i, f"{_text(190 + i, 20)}.\n{line}\n{_text(200 + i, 20)}.") for i in range(2)]
    rows += [(i, " ".join([*_words(210 + i, 30), *middle, *_words(220 + i, 30)])) for i in range(2, 4)]
    assert all(b"".join(piece for _, piece in spans.pieces(text.encode())) == text.encode() for _, text in rows)
    found = {r.doc_id: r for r in spans.remove_repeated_passages(_docs(spark, rows)).collect()}
    assert found[0].text == rows[0][1] and found[2].text == rows[2][1]
    assert found[1].text.split() == f"{_text(191, 20)}. {_text(201, 20)}.".split() and found[1].removed_sentences == 1
    left = found[3].text.split()
    assert left[:30] == _words(213, 30) and left[-30:] == _words(223, 30)
    assert len(left) - 60 <= 2 * (spans.CUT_WINDOW - 1)


# Licences

def test_licence_notices(spark):
    rows = [
        (10, _text(1) + "\nLicensed under the Apache License, Version 2.0.\n" + _text(2)),
        (20, "This work is licenced under the GNU General Public License, version 3."), (30, "My driving license expired. " + _text(3)),
        (40, "This work is licensed under the GNU General Public License, version 2."), *ODD]
    found = {r.doc_id: r for r in licences.scan_licences(_docs(spark, rows).withColumn("licences", F.lit("old"))).collect()}
    assert found[10].licences == ["Apache-2.0"] and found[20].licences == ["GPL-3.0"]
    assert found[30].licences == [] and found[5].licences == []
    both = "Released under the MIT License.\nLicensed under CC BY-NC 4.0. " + _text(9)
    assert [n["licence"] for n in licences.scan(both)] == ["MIT", "CC-BY-NC-4.0"]
    assert licences.scan(rows[0][1])[0]["licence"] == "Apache-2.0"
    assert licences.scan(rows[1][1])[0]["differences"] == ["licensed -> licenced"]
    assert [n["licence"] for n in licences.scan(rows[3][1])] == ["GPL-2.0"]


def test_notices_late_in_a_sentence():
    text = f"Copyright 2020 {_text(300, 40)} released under the MIT License {_text(301, 80)} licensed under CC BY 4.0 {_text(302)}"
    assert [(n["licence"], text[n["position"] :].split()[0]) for n in licences.scan(text)] == [
        ("MIT", "released"), ("CC-BY-4.0", "licensed")]


def test_standard_headers_name_their_licence():
    gnu = ("/* This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public "
           "License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any "
           "later version.\n */")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n\n{}"
           "THIS SOFTWARE IS PROVIDED BY THE AUTHORS \"AS IS\".")
    headers = {
        "MPL-2.0": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was "
                   "not distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3),
        "LGPL-2.0": gnu.format("library", "Library ", 2),
        "LGPL-3.0": gnu.format("program", "Lesser ", 3), "AGPL-3.0": gnu.format("program", "Affero ", 3),
        "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format("3. Neither the name of the owner may be used.\n\n")}
    assert {name: [n["licence"] for n in licences.scan(text)] for name, text in headers.items()} == {
        name: [name] for name in headers}


def test_savings_rank_the_notices():
    """Both notices are confirmed by their wording; the one that explains more of the block wins."""
    text = licences.NOTICES["Apache-2.0"][1]
    ranked = licences.savings(" ".join(licences._words(text)))
    assert ranked[0][1:] == ("Apache-2.0", licences._words(text))
    confirmed = [" ".join(words) for _, _, words in ranked if licences._compare(words, licences._words(text))]
    assert len(confirmed) > 1
    assert licences.scan(text)[0]["saved_bytes"] == ranked[0][0] > next(
        saving for saving, _, words in ranked if " ".join(words) == confirmed[1])


def test_one_line_notices():
    found = {text: [n["licence"] for n in licences.scan(text)] for text in (
        "SPDX-License-Identifier: MIT", "License: MIT", "Distributed under the MIT license", "a license to kill",
        "// SPDX-License-Identifier: GPL-2.0-or-later\n\nint main()", "License: MIT\n\n" + "word " * 3000 + "License: ISC")}
    assert list(found.values()) == [["MIT"], ["MIT"], ["MIT"], [], ["GPL-2.0"], ["MIT", "ISC"]]


def test_notices_in_a_crowd_of_cues_and_far_apart_words():
    notice = " ".join(licences.NOTICES["MPL-2.0"][0].split()[:30])
    assert [n["licence"] for n in licences.scan("license x " * 500 + licences.NOTICES["MPL-2.0"][0] + " license x" * 500)] == ["MPL-2.0"]
    spread = (" " + "/" * 200 + "\n").join(licences.NOTICES["MPL-2.0"][0].split())
    assert [n["licence"] for n in licences.scan(spread)] == ["MPL-2.0"] and licences.scan(notice[:60]) == []


def test_licence_scan_of_an_empty_table(spark):
    assert licences.scan_licences(_docs(spark, []).limit(0)).count() == 0


def test_near_duplicates_keep_columns_of_any_name(spark):
    rows = [(1, _text(1), "a", 7, 1), (2, _text(1), "b", 8, 2), (3, _text(2), "c", 9, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, content int, kept_id int")
    found = simhash.first_of_group(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [rows[0], rows[2]]


def test_sentences_of_a_text_full_of_marks():
    text = b"see v1.2.3.4 at a.b.c! Now? " * 50_000 + b"1." * 500_000
    began = time.process_time()
    found = spans.sentences(text)
    assert b"".join(found) == text and found[0] == b"see v1.2.3.4 at a.b.c! " and len(found) == 100_001
    assert time.process_time() - began < 10
