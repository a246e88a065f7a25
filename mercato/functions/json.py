"""Strict JSON parsing into VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_strict(text: Column) -> Column:
    """The parsed value when the whole text is exactly one JSON value, else null.

    A plain parse stops after the first value and ignores what follows. Text that
    parses both as the only element of a list and as a field of an object can't
    close either early, so nothing may follow its value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(wrapped.isNotNull() & field.isNotNull() & single, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_json_object(text: Column) -> Column:
    """True when the whole text is exactly one JSON object."""
    v = parse_json_strict(text)
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_list(text: Column, ddl: str) -> Column:
    """A list column decoded from JSON text; invalid JSON or a non-list gives an empty list."""
    return F.coalesce(F.try_variant_get(parse_json_strict(text), "$", ddl), F.array().cast(ddl))


def list_json(values: Column) -> Column:
    """A list column encoded as JSON text (non-ASCII kept as is)."""
    return F.to_json(values)
