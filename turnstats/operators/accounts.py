"""Accounts with different ids that look like one person.

Two accounts match when they share a birth date and their names differ in at most one
character. Names meet by what is left when one character is taken out, so no two
accounts are compared unless they differ in so little:

* Equal rests with the character taken from the same place: one was replaced.
* A rest that equals another whole name: one was inserted or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstats.operators.graph import connected_components
from turnstats.session import written_table


def account_names(accounts: DataFrame) -> DataFrame:
    """`player_id`, `born` and `name` (lower case) of accounts that have all three.

    `accounts`: `player_id`, `dob` (timestamp), `first_name`, `last_name`.
    """
    return accounts.select(
        "player_id",
        F.to_date("dob").alias("born"),
        F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("name"),
    ).dropna()


def _without(place: Column) -> Column:
    """The name without the character at `place`, from 1."""
    return F.concat(F.substring("name", F.lit(1), place - 1), F.substring("name", place + 1, F.char_length("name")))


def matching_names(names: DataFrame) -> DataFrame:
    """Links `src`, `dst` that connect the ids of all matching names, without listing every pair.

    Rests meet in groups. All names of a group match the one with the smallest id among
    those that are whole there, or that lost a character at the same place.
    """
    same = names.groupBy("born", "name").agg(F.min("player_id").alias("id"))
    same = written_table(same, "account-names")
    places = F.sequence(F.lit(1), F.char_length("name"))
    rest = lambda place, kind, centre: F.struct(kind.alias("place"), _without(place).alias("rest"), F.lit(centre).alias("centre"))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("rest"), F.lit(True).alias("centre")))
    keys = same.select(
        "id", "born",
        F.explode(F.concat(
            whole, F.transform(places, lambda i: rest(i, i, True)), F.transform(places, lambda i: rest(i, F.lit(0), False))
        )).alias("k"),
    ).select("id", "born", "k.*")
    group = ["born", "place", "rest"]
    centres = keys.groupBy(*group).agg(
        F.min(F.when(F.col("centre"), F.col("id"))).alias("dst"), F.min("id").alias("_low"), F.max("id").alias("_high")
    ).filter("dst IS NOT NULL AND _low <> _high").select(*group, "dst")
    near = keys.join(centres, group).select(F.col("id").alias("src"), "dst")
    equal = names.join(same, ["born", "name"]).select(F.col("player_id").alias("src"), F.col("id").alias("dst"))
    return near.unionByName(equal).filter("src <> dst")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Every account with a match: `player_id`, `person` (the smallest id of its chain) and `accounts` in the chain."""
    people = connected_components(matching_names(account_names(accounts)))
    people = written_table(people, "people")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "component").select(
        F.col("id").alias("player_id"), F.col("component").alias("person"), "accounts"
    )
