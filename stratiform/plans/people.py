"""Reports on people across the topic, the landing area, staging and the layers."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.functions import is_json_object, json_struct, short_id
from stratiform.operators import connected_components, value_versions
from stratiform.session import written
from stratiform.sources.topic import value_text

PLACES = ("messages", "landed", "staged", "bronze", "silver", "gold")


def _id_of(text: Column) -> Column:
    """The top-level id of a JSON object as text, else NULL."""
    return json_struct(F.when(is_json_object(text), text), "id string").getField("id")


def contact_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages with a profile id, as offset, timestamp, id, email and phone; and all others, as they are."""
    text = value_text()
    profile = json_struct(F.when(is_json_object(text), text), "id string, email string, phone string")
    read = messages.withColumn("__profile", profile)
    known = F.col("__profile.id").isNotNull()
    return read.where(known).select("offset", "timestamp", "__profile.*"), read.where(~F.coalesce(known, F.lit(False))).drop("__profile")


def contact_history(contacts: DataFrame) -> DataFrame:
    """Every version of each person's email and phone, in offset order; going back to earlier values is a new one."""
    versions = value_versions(contacts, "id", "offset", ["email", "phone"], "timestamp")
    return versions.select(
        "id", "version", "email", "phone", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"),
        F.col("rows").alias("messages"), F.col("since").alias("changed_at"), "current",
    )


def trace_people(messages: DataFrame, landed: DataFrame, staged: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """How many rows each person, known by profile id, has in each place.

    In silver and gold a person has the rows with their short id and a username
    of theirs in bronze, so that those who lost their short id to another show.
    Documents that are no JSON object and null ids belong to nobody. All places
    are counted in one shuffle of small rows, and rows of one id are counted
    before it.
    """
    ids = {
        "messages": messages.select(_id_of(value_text()).alias("id")),
        "landed": landed.select(_id_of(F.col("content")).alias("id")),
        "staged": staged.select(_id_of(F.col("raw")).alias("id")),
        "bronze": bronze.select("id"),
    }
    found = [rows.where("id is not null").select("id", F.lit(place).alias("place"), F.lit(1).cast("long").alias("n")) for place, rows in ids.items()]
    names = bronze.where("id is not null and username is not null").select("id", "username").distinct().withColumn("short", short_id("id"))
    for place, layer in (("silver", silver), ("gold", gold)):
        rows = layer.groupBy(F.col("id").alias("short"), "username").agg(F.count("*").alias("n"))
        found.append(names.join(rows, ["short", "username"]).select("id", F.lit(place).alias("place"), "n"))
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(
        *[F.coalesce(F.sum(F.when(F.col("place") == place, F.col("n"))), F.lit(0)).cast("long").alias(place) for place in PLACES]
    )


def linked_accounts(messages: DataFrame) -> DataFrame:
    """The customer that each profile id on the topic belongs to, and how many ids that customer has.

    Ids that ever had the same email (A-Z in either case) or username are one
    customer, as are those linked through others; the smallest id names it.
    Null and empty values link nobody, and messages without an id are ignored.

    Ids, emails and usernames are the nodes of one graph, so a username that
    very many ids share costs one link for each, not one for each pair.
    """
    text = value_text()
    profile = json_struct(F.when(is_json_object(text), text), "id string, email string, username string")
    seen = messages.select(profile.alias("profile")).select("profile.*").where("id is not null")
    # Ids sort before other nodes, so that the smallest node of a customer is an id.
    email = F.concat(F.lit("1"), F.translate("email", ascii_uppercase, ascii_lowercase))
    nodes = F.array(F.when(F.col("email") != "", email), F.when(F.col("username") != "", F.concat(F.lit("2"), "username")))
    accounts = written(seen.select(F.concat(F.lit("0"), "id").alias("node"), F.explode(nodes).alias("value")).distinct(), "accounts")
    roots = connected_components(accounts.where("value is not null").select(F.col("node").alias("a"), F.col("value").alias("b")))
    members = written(accounts.select("node").distinct().join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "members")
    # Written first, so that the join can split a customer with very many ids.
    sizes = written(members.groupBy("root").agg(F.count("*").alias("profiles")), "customers")
    return members.join(sizes, "root").select(F.substring("node", 2, 2**31 - 1).alias("id"), F.substring("root", 2, 2**31 - 1).alias("customer_id"), "profiles")
