"""Landed tables read from Parquet and from JSON Lines give the same rows."""

import pytest

from mercato.sources import landed, schemas


@pytest.mark.parametrize("name", sorted(schemas.LANDED))
def test_json_landing_round_trip(spark, data_root, scratch_dir, name):
    src = f"{data_root}/sf0.001"
    df = landed.read_landed(spark, src, name)
    df.write.json(landed.table_path(scratch_dir, name, "json"))
    back = landed.read_landed(spark, scratch_dir, name, "json")
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_unknown_format_is_refused(spark, data_root):
    with pytest.raises(ValueError):
        landed.read_landed(spark, f"{data_root}/sf0.001", "order_pages", "xlsx")


def _csv_field(value):
    """A CSV field: nothing for null, a quoted empty field for '', quotes where needed."""
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"\n\r'):
        return '"' + value.replace('"', '""') + '"'
    return value


def test_command_line_resolves_jobs():
    from mercato.__main__ import resolve
    from mercato.plans import sales
    from mercato.streaming import jobs

    assert resolve("sales.top_products") is sales.top_products
    assert resolve("streaming.stream_sales_refresh") is jobs.stream_sales_refresh
    for bad in ("nothing.top_products", "sales", "sales._common", "sales.missing", "streaming.read_stream_landed",
                "customers.link_identities"):
        with pytest.raises(SystemExit):
            resolve(bad)
