"""JSON access on profile pages, kept in Spark's Variant type.

Pages are parsed once with `parse_json`; every field below is read with
`try_variant_get`, which returns NULL on a missing path or a type mismatch
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_elements(page: Column) -> Column:
    """The array of a parsed page. Fails the job if the page is not an array.

    `variant_get` raises on an object, a number or a string. A JSON `null`
    page would silently explode to nothing, so it is rejected explicitly.
    """
    return F.when(
        F.is_variant_null(page) | page.isNull(),
        F.raise_error(F.lit("player page is not a JSON array")),
    ).otherwise(F.variant_get(page, "$", "array<variant>"))


def is_json_array(text: Column) -> Column:
    """True when the whole text is one JSON array.

    The parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first of two elements, the second being its own hash,
    which only comes second when nothing follows the first value.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return (F.try_variant_get(pair, "$[1]", "bigint") == mark) & F.try_variant_get(
        pair, "$[0]", "array<variant>"
    ).isNotNull()


def is_object(value: Column) -> Column:
    """True when the Variant holds a JSON object."""
    return F.coalesce(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), F.lit(False))


def has_key(value: Column, key: str) -> Column:
    """True when the object has the top-level `key`, even with a JSON null value."""
    return F.coalesce(F.try_variant_get(value, f"$.{key}", "variant").isNotNull(), F.lit(False))


def get_text(value: Column, path: str) -> Column:
    """Text at `path`: strings as they are, other values as their JSON text.

    NULL when the path is missing or holds JSON null.
    """
    return F.try_variant_get(value, f"$.{path}", "string")


def get_value(value: Column, path: str) -> Column:
    """The Variant at `path`, NULL when missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_text(value: Column) -> Column:
    """A Variant as JSON text; JSON null and SQL NULL both give NULL."""
    return F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string")).otherwise(
        F.to_json(value)
    )
