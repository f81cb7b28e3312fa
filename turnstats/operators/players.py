"""Profile pages: explode into player elements, validate and split.

A page is one JSON array. Each element should be an envelope
`{"id": ..., "data": {...}}`; it is accepted when it is an object with a
top-level key exactly `data`, even if that value is JSON null. Everything
here is row-local (no shuffle): parse, explode, flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.functions.json import get_text, get_value, has_key, is_object, json_text, page_elements

PROFILE_KEY = "data"
ID_KEY = "id"

OK = "ok"
NOT_AN_OBJECT = "not_an_object"
NO_DATA_KEY = "no_data_key"


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per page element: `page_no`, `position` (0-based), `element`
    (Variant) and the page's `create_timestamp`. A page that is not a JSON
    array, or is not JSON at all, fails the job."""
    parsed = pages.select("page_no", "create_timestamp", F.parse_json("player_blob").alias("_page"))
    return parsed.select(
        "page_no",
        "create_timestamp",
        F.posexplode(page_elements(F.col("_page"))).alias("position", "element"),
    )


def element_verdicts(elements: DataFrame) -> DataFrame:
    """Add `player_id`, `reason`, `passed` and `profile` (the Variant under `data`)."""
    obj = is_object(F.col("element"))
    with_key = obj & has_key(F.col("element"), PROFILE_KEY)
    return elements.withColumns(
        {
            "player_id": F.when(obj, get_text(F.col("element"), ID_KEY)),
            "reason": F.when(~obj, F.lit(NOT_AN_OBJECT)).when(~with_key, F.lit(NO_DATA_KEY)).otherwise(F.lit(OK)),
            "passed": with_key,
            "profile": F.when(with_key, get_value(F.col("element"), PROFILE_KEY)),
        }
    )


def player_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict per staged element, identified by page and position."""
    v = element_verdicts(explode_pages(pages))
    return v.select(
        "page_no",
        F.col("position").cast("int").alias("position"),
        "player_id",
        "passed",
        "reason",
        (F.col("passed") & is_object(F.col("profile"))).alias("has_profile"),
    )


def accepted_records(pages: DataFrame) -> DataFrame:
    """Accepted elements: `player_id`, `profile` (Variant, NULL for JSON null),
    `create_timestamp`, `page_no`, `position`."""
    v = element_verdicts(explode_pages(pages)).filter(F.col("passed"))
    return v.select(
        "player_id",
        F.when(~F.is_variant_null(F.col("profile")), F.col("profile")).alias("profile"),
        "create_timestamp",
        "page_no",
        F.col("position").cast("int").alias("position"),
    )


def accepted_players(pages: DataFrame) -> DataFrame:
    """The published shape of accepted profiles: id, profile as JSON text, load time."""
    return accepted_records(pages).select("player_id", json_text(F.col("profile")).alias("details"), "create_timestamp")


def rejected_players(pages: DataFrame) -> DataFrame:
    """Rejected elements, whole, as JSON text with their page's load time."""
    v = element_verdicts(explode_pages(pages)).filter(~F.col("passed"))
    return v.select("player_id", F.to_json("element").alias("details"), "create_timestamp")
