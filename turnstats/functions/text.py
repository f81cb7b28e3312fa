"""Checks and casts for numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_int_text(col: Column) -> Column:
    """True when `col` is a non-empty run of ASCII digits that fits in an INT.

    Signs, spaces, decimal points and non-ASCII digits all fail; leading
    zeros pass (`004` is 4). NULL in gives NULL out. A regex anchored with
    `$` would also accept a trailing newline, so the check instead asks for
    no character outside 0-9 and lets `try_cast` reject overflow.
    """
    return (col != F.lit("")) & ~col.rlike("[^0-9]") & col.try_cast("int").isNotNull()


def text_to_int(col: Column) -> Column:
    """The INT value of a digit string, NULL for NULL or anything unparsable."""
    return col.try_cast("int")
