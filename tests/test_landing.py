"""API responses read from JSON files, broken ones included. The broken lines are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import landing
from mercato.sinks import TableStore
from mercato.sources import schemas


@pytest.mark.parametrize("name", list(landing.SOURCES))
def test_broken_responses_are_set_aside_and_the_others_load_whole(spark, data_root, scratch_dir, name):
    rows = spark.read.schema(schemas.LANDED[name]).parquet(f"{data_root}/sf0.001/{name}.parquet").limit(40)
    lines = [r[0] for r in rows.select(F.to_json(F.struct("*"))).collect()]
    broken = [lines[0][: len(lines[0]) // 2], "", "no json", lines[1][:-1]]
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/page.json", "w", encoding="utf-8") as file:
        file.write("\n".join([broken[0], *lines, *broken[1:]]) + "\n")
    store = TableStore(spark, f"{scratch_dir}/tables")
    report = landing.ingest_api_responses(spark, {name: f"{scratch_dir}/in"}, store).first()
    assert (report.source, report.lines, report.loaded, report.rejected) == (name, len(lines) + 4, len(lines), 4)
    stored = store.read(f"landed/{name}", schemas.LANDED[name])
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, rows.collect()))
    rejected = store.read(f"{landing.REJECTED}/{name}", "file string, text string").collect()
    assert sorted(map(tuple, rejected)) == sorted(("page.json", text) for text in broken)
    records, amount = landing.SOURCES[name]()
    assert report.records == rows.agg(F.sum(records)).first()[0]
    assert report.amount == float(rows.agg(F.sum(amount)).first()[0] or 0)
