"""Raw CSV move extracts, parsed under the loader's text conventions.

The format is not quoted CSV: fields are split at every comma, a `"` is part
of the value, an empty field is `''` and only `\\N` means NULL. Line 1 is the
header; empty lines are skipped; a line with other than five fields fails its
whole file.

Parsing runs per file with higher-order array functions on the file's own
row: split into lines, check every line, and explode only files that passed.
No shuffle is needed to decide a file's fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ("game_id", "player_id", "move_number", "column_no", "result")
NULL_MARK = "\\N"


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV extract files (a file, folder or glob) as one row per file:
    `extract_id`, `file_name`, `body`, `fetched_ts` (the file's modification time)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("extract_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.decode("content", "UTF-8").alias("body"),
        F.col("modificationTime").alias("fetched_ts"),
    )


def _field(parts: Column, i: int) -> Column:
    value = F.element_at(parts, i + 1)
    return F.when(value == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(value)


def _numbered_lines(body: Column) -> Column:
    """(line_no, text) for every non-empty line after the header."""
    lines = F.split(body, "\n", -1)
    numbered = F.transform(lines, lambda text, i: F.struct((i + 1).cast("int").alias("line_no"), text.alias("text")))
    return F.filter(numbered, lambda x: (x["line_no"] > 1) & (x["text"] != ""))


def parse_extracts(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, failures) from extracts with `extract_id` and `body`.

    rows: `extract_id`, `line_no` and the five text fields for every line of
    every file without a malformed line. failures: `extract_id`,
    `first_bad_line` and the number of bad lines, one row per failed file.
    Other columns of `extracts` are carried along on both outputs.
    """
    extra = [c for c in extracts.columns if c not in ("extract_id", "body")]
    checked = extracts.select(
        "extract_id",
        *extra,
        _numbered_lines(F.col("body")).alias("_lines"),
    ).withColumn(
        "_bad", F.filter("_lines", lambda x: F.size(F.split(x["text"], ",", -1)) != len(FIELDS))
    )
    failures = checked.filter(F.size("_bad") > 0).select(
        "extract_id",
        *extra,
        F.col("_bad")[0]["line_no"].alias("first_bad_line"),
        F.size("_bad").alias("bad_lines"),
    )
    good = checked.filter(F.size("_bad") == 0).select("extract_id", *extra, F.explode("_lines").alias("_l"))
    parts = F.split(F.col("_l.text"), ",", -1)
    rows = good.select(
        "extract_id",
        *extra,
        F.col("_l.line_no").alias("line_no"),
        *[_field(parts, i).alias(name) for i, name in enumerate(FIELDS)],
    )
    return rows, failures


def read_moves_csv(extracts: DataFrame) -> DataFrame:
    """Parsed text rows of every well-formed extract."""
    rows, _ = parse_extracts(extracts.select("extract_id", "body"))
    return rows
