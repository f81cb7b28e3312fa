"""Exact duplicate detection over whole texts, ignoring ASCII white space.

Texts meet by a 128-bit hash of their normalised form; inside each group the
smallest and the largest text are compared byte by byte, so a hash collision
never merges different texts. Only hashes and counts are grouped, with partial
sums, so a group of copies with a large share of all rows stays spread out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstats.session import cut_lineage

FILTER_SIZE = 1 << 18
ASCII_SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per document with the document of its group that stays.

    Columns: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`. Texts are
    equal when they agree after deleting ASCII white space; a null text counts
    as empty. Of equal texts the one with the most code points stays, then the
    smallest id. Rows that repeat an id form one group like other copies, and
    each is marked kept if its id stays. Ids may be text; a row without an id stays
    only if all its copies lack one. Other columns of `docs` are ignored.
    An empty input gives an empty result.
    """
    whole = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bare = without_space(F.col("text"))
    marks = cut_lineage(
        whole.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
            content_hash(bare).alias("content"),
            F.sha2(bare, 256).alias("text_sha256"),
        )
    )
    # Each step ends before the next one groups by another key, so that adaptive
    # execution can split the join where one text has a large share of all rows.
    shared = cut_lineage(marks.groupBy("content").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("content"))
    suspects = cut_lineage(marks.join(shared, "content").select("doc_id", "content")).distinct()
    # Most texts are unique. Those that cannot be in a shared group stay out of the
    # shuffle: a list of at most FILTER_SIZE numbers, whatever the input, tells them.
    number = lambda content: F.pmod(F.xxhash64(content), F.lit(FILTER_SIZE))
    maybe = shared.select(number(F.col("content")).alias("number")).distinct()
    texts = whole.select("doc_id", bare.alias("bare")).withColumn("number", number(content_hash(F.col("bare"))))
    texts = texts.join(F.broadcast(maybe), "number", "left_semi").join(suspects, "doc_id")
    texts = texts.filter(content_hash(F.col("bare")) == F.col("content"))
    collided = cut_lineage(
        texts.groupBy("content").agg(F.min("bare").alias("low"), F.max("bare").alias("high"))
        .filter("low <> high").select("content")
    )
    marks = marks.withColumn("variant", F.lit(None).cast("string"))
    if not collided.isEmpty():
        split = texts.join(collided, "content").select("doc_id", "content", F.col("bare").alias("other")).distinct()
        split = split.withColumn("text_sha256", F.sha2("other", 256))
        marks = marks.join(split, ["doc_id", "content", "text_sha256"], "left").withColumn("variant", F.col("other"))
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id")))
    key = F.struct("content", "variant")
    groups = marks.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    groups = cut_lineage(groups.select("key", "group_size", F.col("best.keep_id").alias("keep_id")))
    return marks.withColumn("key", key).join(groups, "key").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
