"""Profile-level reports over accepted player records.

Input is `players.accepted_records`: `player_id`, `profile` (Variant),
`create_timestamp`, `page_no`, `position`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstats.functions.json import get_text, get_value, is_object, json_text

PROFILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Output column and profile path for each flattened field.
FLAT_FIELDS = (
    ("title", "name.title"),
    ("first_name", "name.first"),
    ("last_name", "name.last"),
    ("email", "email"),
    ("nationality", "nat"),
    ("gender", "gender"),
    ("phone", "phone"),
    ("cell", "cell"),
    ("street", "location.street"),
    ("city", "location.city"),
    ("state", "location.state"),
    ("postcode", "location.postcode"),
    ("national_id_name", "id.name"),
    ("national_id_value", "id.value"),
)

# Fields whose fill rate is reported, as paths into the profile.
COMPLETENESS_FIELDS = (
    "nat",
    "email",
    "dob",
    "registered",
    "gender",
    "phone",
    "cell",
    "name.first",
    "name.last",
    "id.value",
    "location.postcode",
    "location.city",
)

# Top-level profile keys that hold secrets: login credentials and the national id.
SECRET_KEYS = ("login", "id")


def profile_time(path: str):
    return F.try_to_timestamp(get_text(F.col("profile"), path), F.lit(PROFILE_TIME_FORMAT))


def latest_profiles(records: DataFrame) -> DataFrame:
    """One current row per player: the record from the latest load, then the
    highest page, then the latest position in its page.

    `max_by` over a struct key aggregates partially on the map side, so a
    player with many records costs no more than one with few. Applying it to
    the union of a current table and a new load gives the same result as
    applying it to all loads at once, which is what `merge_profiles` does.
    """
    keyed = records.filter(F.col("player_id").isNotNull()).select(
        "player_id",
        F.struct("create_timestamp", "page_no", "position").alias("_order"),
        F.struct(
            get_text(F.col("profile"), "nat").alias("nationality"),
            get_text(F.col("profile"), "email").alias("email_address"),
            json_text(F.col("profile")).alias("details"),
            F.col("create_timestamp"),
            F.col("page_no"),
            F.col("position"),
        ).alias("_row"),
    )
    best = keyed.groupBy("player_id").agg(F.max_by("_row", "_order").alias("_row"))
    return best.select("player_id", "_row.*")


def merge_profiles(current: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert one load's latest records into the keyed profile table."""
    order = F.struct("create_timestamp", "page_no", "position")
    both = current.unionByName(load)
    best = both.groupBy("player_id").agg(F.max_by(F.struct(*[c for c in both.columns if c != "player_id"]), order).alias("_r"))
    return best.select("player_id", "_r.*")


HISTORY_COLUMNS = ("player_id", "version", "valid_from", "valid_to", "nationality", "email_address", "details")


def merge_profile_history(history: DataFrame | None, records: DataFrame) -> DataFrame:
    """Add the records of one or more later loads to the history of profile versions.

    Of a player's records with one load time only the last counts. A record whose
    profile equals the one before it adds no version; profiles compare as JSON values.
    The versions kept so far stand for all earlier records, so merging loads one by
    one and merging them together give the same table.
    """
    keyed = records.filter(F.col("player_id").isNotNull()).select(
        "player_id",
        F.col("create_timestamp").alias("valid_from"),
        F.struct("page_no", "position").alias("_order"),
        F.struct(
            get_text(F.col("profile"), "nat").alias("nationality"),
            get_text(F.col("profile"), "email").alias("email_address"),
            json_text(F.col("profile")).alias("details"),
        ).alias("_row"),
    )
    states = keyed.groupBy("player_id", "valid_from").agg(F.max_by("_row", "_order").alias("_row"))
    states = states.select("player_id", "valid_from", "_row.*")
    if history is not None:
        states = states.unionByName(history.select(*states.columns))
    timeline = Window.partitionBy("player_id").orderBy("valid_from")  # at most one row a load
    changed = states.withColumns(
        {"_first": F.row_number().over(timeline) == 1, "_before": F.lag("details").over(timeline)}
    ).filter(F.col("_first") | ~F.col("details").eqNullSafe(F.col("_before")))
    return changed.withColumns(
        {"version": F.row_number().over(timeline), "valid_to": F.lead("valid_from").over(timeline)}
    ).select(*HISTORY_COLUMNS)


def latest_profiles_from_details(latest: DataFrame) -> DataFrame:
    """The published columns of the current-profile table."""
    return latest.select("player_id", "nationality", "email_address", "details", "create_timestamp", "page_no")


def profile_flat(records: DataFrame) -> DataFrame:
    """Every accepted profile flattened into typed columns."""
    prof = F.col("profile")
    return records.select(
        "player_id",
        "create_timestamp",
        *[get_text(prof, path).alias(name) for name, path in FLAT_FIELDS],
        profile_time("dob").alias("dob"),
        profile_time("registered").alias("registered"),
    )


def redacted_profiles(records: DataFrame) -> DataFrame:
    """Profiles without login secrets or national id numbers.

    Objects are re-serialised from a map with the secret keys filtered out;
    any other profile value is kept as it is.
    """
    prof = F.col("profile")
    as_map = F.try_variant_get(prof, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin(*SECRET_KEYS))
    redacted = F.when(is_object(prof), F.to_json(kept)).otherwise(json_text(prof))
    return records.select("player_id", "create_timestamp", redacted.alias("details"))


def profile_completeness(records: DataFrame) -> DataFrame:
    """Share of accepted records that fill each profile field.

    One pass computes every field's counts in a single aggregate row, which
    is then unpivoted; the data are never grouped by field.
    """
    prof = F.col("profile")
    sums = []
    for i, path in enumerate(COMPLETENESS_FIELDS):
        value = get_value(prof, path)
        missing = value.isNull() | F.is_variant_null(value)
        empty = F.coalesce(get_text(prof, path) == "", F.lit(False)) & ~missing
        sums += [F.count_if(F.coalesce(missing, F.lit(True))).alias(f"m{i}"), F.count_if(empty).alias(f"e{i}")]
    one = records.agg(F.count(F.lit(1)).alias("records"), *sums)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("field"), F.col(f"m{i}").alias("missing"), F.col(f"e{i}").alias("empty"))
                for i, p in enumerate(COMPLETENESS_FIELDS)
            ]
        )
    )
    out = one.select("records", stacked.alias("s")).select("s.field", "records", "s.missing", "s.empty")
    return out.withColumn(
        "filled_share",
        ((F.col("records") - F.col("missing") - F.col("empty")) / F.col("records")).cast("double"),
    )


def duplicate_profiles(records: DataFrame) -> DataFrame:
    """Players with several accepted records, and how far the records disagree."""
    prof = F.col("profile")
    return (
        records.filter(F.col("player_id").isNotNull())
        .select(
            "player_id",
            "create_timestamp",
            get_text(prof, "email").alias("email"),
            get_text(prof, "nat").alias("nat"),
        )
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("email").alias("emails"),
            F.count_distinct("nat").alias("nationalities"),
            F.min("create_timestamp").alias("first_seen"),
            F.max("create_timestamp").alias("last_seen"),
        )
        .filter(F.col("records") > 1)
    )


def registration_cohort_activity(latest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Players and games by registration year of the current profile.

    Activity comes from an inner join (which adaptive execution can split
    for house accounts with many games); the per-year player counts come
    from the profiles alone, and the two small per-year results are joined.
    """
    registered = F.try_variant_get(F.try_parse_json("details"), "$.registered", "string")
    year = F.year(F.try_to_timestamp(registered, F.lit(PROFILE_TIME_FORMAT)))
    players = latest.select("player_id", year.alias("registered_year"))
    games = pairs.filter(F.col("player_id").isNotNull()).select("player_id", "game_id")
    sizes = players.groupBy("registered_year").agg(F.count(F.lit(1)).alias("players"))
    active = (
        players.join(games, "player_id")
        .groupBy("registered_year")
        .agg(F.count_distinct("player_id").alias("active_players"), F.count_distinct("game_id").alias("games"))
    )
    return sizes.join(active, sizes["registered_year"].eqNullSafe(active["registered_year"]), "left").select(
        sizes["registered_year"],
        "players",
        F.coalesce("active_players", F.lit(0)).cast("bigint").alias("active_players"),
        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
    )


def profile_as_of_game(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Every known player of every game with the profile version that was valid when it was played.

    A game is as old as its earliest accepted row. A player's versions travel as one
    row, at most one version a load, so a player with many games has them looked up,
    not multiplied. Without a version of that time the profile columns are null.
    """
    pairs = accepted.groupBy("game_id", "player_id").agg(F.min("create_timestamp").alias("first"))
    played = pairs.select("game_id", "player_id", F.min("first").over(Window.partitionBy("game_id")).alias("played_at"))
    fields = ["version", "nationality", "email_address"]
    versions = history.groupBy("player_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", *fields)).alias("versions")
    )

    def valid(version: Column) -> Column:
        ended = F.coalesce(version["valid_to"] <= F.col("played_at"), F.lit(False))
        return (version["valid_from"] <= F.col("played_at")) & ~ended

    known = played.filter(F.col("player_id").isNotNull()).join(versions, "player_id", "left")
    then = F.get(F.filter("versions", valid), F.lit(0))
    return known.select("game_id", "player_id", "played_at", *[then[f].alias(f) for f in fields])
