"""The corpus pipeline on small tables that the tests build, odd rows included."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed, sentences=6):
    """Made-up sentences."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(3, 8)))
    return " ".join(" ".join(word() for _ in range(10)).capitalize() + "." for _ in range(sentences))


def _folder(spark, path, docs, labels=(), items=()):
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs], DOCS),
        "labels": spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame(list(items), "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_stages_take_effect_in_turn(spark, tmp_path):
    item = _text(900, 3)
    good = {i: _text(i) for i in range(40)}
    bad = {100 + i: " ".join(w + "%%%" for w in _text(100 + i).split()) for i in range(40)}
    shared = _text(901, 5)
    odd = [(None, None), (201, ""), (202, "too short"), (203, good[3]), (203, good[3]), (204, f"{_text(204)} {item} {_text(205)}"),
           (205, f"{_text(206)} {shared} {_text(207)}"), (206, f"{_text(208)} {shared} {_text(209)}"), (None, _text(210))]
    labels = [(i, int(i in good), 0) for i in [*good, *bad]] + [(None, 1, 0), (3, None, None)]
    folder = _folder(spark, tmp_path, [*good.items(), *bad.items(), *odd], labels, [(1, item), (2, None), (3, "")])

    docs, kept = corpus_pipeline.read_table(spark, folder, "documents"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/stage-{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    quality, distinct, cut, clean = kept
    assert set(quality) == {*good, 203, 204, 205, 206, None}
    assert set(distinct) == set(quality) - {203}
    assert set(cut) == set(distinct) and shared in cut[205] and shared not in cut[206]
    assert set(clean) == set(cut) - {204}

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(clean)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).count() == 0
