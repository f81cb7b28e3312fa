"""Mending of staged moves whose values are right but badly written.

Only the writing changes: white space and one pair of quotes around a value go,
results are put in lower case, and whole numbers lose a plus sign and zero
decimals. Any other value stays as it is, and so do nulls and ids.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\r\n"
WHOLE_NUMBER = r"\A\+?([0-9]+)(?:\.0*)?\z"
MENDED = ("move_number", "column_no", "result")


def mend_text(value: Column) -> Column:
    """The value without surrounding white space and quotes; a whole number as its digits."""
    bare = F.btrim(value, F.lit(SPACE))
    quoted = (F.length(bare) >= 2) & bare.startswith('"') & bare.endswith('"')
    inner = F.when(quoted, F.btrim(bare.substr(F.lit(2), F.length(bare) - 2), F.lit(SPACE))).otherwise(bare)
    return F.regexp_replace(inner, WHOLE_NUMBER, "$1")


def mend_moves(moves: DataFrame) -> DataFrame:
    """The moves with mended values, `repaired` if one changed, and the values before in `staged`."""
    mended = {name: mend_text(F.col(name)) for name in MENDED}
    mended["result"] = F.translate(mended["result"], ascii_uppercase, ascii_lowercase)
    before = F.struct(*MENDED)
    return (
        moves.withColumn("staged", before)
        .withColumns(mended)
        .withColumn("repaired", ~before.eqNullSafe(F.col("staged")))
    )


def as_staged(moves: DataFrame) -> DataFrame:
    """Mended moves with their values as they were."""
    return moves.withColumns({name: F.col(f"staged.{name}") for name in MENDED}).drop("staged", "repaired")
