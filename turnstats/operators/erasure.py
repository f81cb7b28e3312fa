"""Removal of single players' records from profile tables and staged pages.

A record belongs to a player if it is a JSON object whose top-level id, as text, is
exactly the player's id. Records without an id, or that are no objects, belong to
nobody and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstats.functions.json import get_text, is_object, page_elements
from turnstats.operators.players import ID_KEY


def erase_rows(records: DataFrame, players: DataFrame) -> DataFrame:
    """The rows of a table of records that belong to none of the players."""
    return records.join(players, "player_id", "left_anti").select(*records.columns)


def count_elements(pages: DataFrame) -> int:
    """Elements of all pages."""
    elements = F.size(page_elements(F.parse_json("player_blob")))
    return pages.agg(F.coalesce(F.sum(elements), F.lit(0)).cast("bigint")).first()[0]


def _owner(element: Column) -> Column:
    return F.when(is_object(element), get_text(element, ID_KEY))


def erase_from_pages(pages: DataFrame, players: DataFrame) -> DataFrame:
    """The pages without the players' elements; a page without any of them stays byte for byte.

    The other elements of a changed page keep their order and stay the same JSON values.
    Which ids must go is found per page text, so only ids are shuffled by player.
    """
    keyed = pages.withColumn("_page", F.sha2("player_blob", 256))
    owners = keyed.select("_page", F.explode(page_elements(F.parse_json("player_blob"))).alias("_element")).select(
        "_page", _owner(F.col("_element")).alias("player_id")
    )
    leaving = owners.join(players, "player_id", "left_semi").groupBy("_page").agg(F.collect_set("player_id").alias("_ids"))
    kept = F.filter(
        page_elements(F.parse_json("player_blob")),
        lambda e: _owner(e).isNull() | ~F.array_contains(F.col("_ids"), _owner(e)),
    )
    return (
        keyed.join(leaving, "_page", "left")
        .withColumn("player_blob", F.when(F.col("_ids").isNull(), F.col("player_blob")).otherwise(F.to_json(kept)))
        .select(*pages.columns)
    )
