"""Erasing one account from every table that holds its data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stratiform.functions import is_json_object, json_struct
from stratiform.schemas import LANDING_PREFIX
from stratiform.sources.landing import object_file_name
from stratiform.sources.topic import value_text

# Columns that hold JSON text, and those that name a landed file.
TEXTS = {"api_responses": "body", "profile_messages": "value", "landed_objects": "content", "staged_docs": "raw", "staging_load_docs": "raw"}
FILES = {"landed_objects": "path", "staged_docs": "file_name", "staging_load_docs": "file_name", "load_log": "file_name"}
# Layers with whole profile ids, and those whose short ids several people share.
BY_ID, BY_USERNAME = ("bronze_details",), ("silver_details", "gold_details")
# A username with more ids than this is no single account, and erasing it is refused.
MOST_IDS = 1_000


def _profiles(table: str) -> Column:
    """The profiles in a row's JSON text, as an array of id and username."""
    text = F.col(TEXTS[table]).cast("string")
    if table != "api_responses":
        return F.array(json_struct(text, "id string, username string"))

    def login(result: Column) -> Column:
        found = json_struct(json_struct(result, "login string").getField("login"), "uuid string, username string")
        return F.struct(found.getField("uuid").alias("id"), found.getField("username").alias("username"))

    # Each result is parsed by itself, so that an odd one doesn't hide the others.
    return F.transform(json_struct(text, "results array<string>").getField("results"), login)


def _mentions(table: str, names: list[str]) -> Column:
    text = F.col(TEXTS[table]).cast("string")
    return F.exists(F.lit(names), lambda name: F.contains(text, name))


def _may_hold(table: str, names: list[str]) -> Column:
    """False for texts that can't hold any of ``names``, not even escaped, and so needn't be parsed."""
    return _mentions(table, names) | F.contains(F.col(TEXTS[table]).cast("string"), F.lit("\\"))


def _is_object(table: str) -> Column:
    return is_json_object(value_text(TEXTS[table]) if table == "profile_messages" else TEXTS[table])


def account_ids(tables: dict[str, DataFrame], username: str) -> list[str]:
    """Every id that a profile with ``username`` has in any of ``tables``."""
    found = [tables[name].where(F.col("username") == username).select("id") for name in BY_ID]
    for name in TEXTS:
        rows = tables[name].where(_may_hold(name, [username])).where(_is_object(name))
        found.append(rows.select(F.explode(_profiles(name)).alias("profile")).where(F.col("profile.username") == username).select("profile.id"))
    ids = found[0]
    for more in found[1:]:
        ids = ids.unionByName(more)
    listed = [row["id"] for row in ids.where("id is not null").distinct().limit(MOST_IDS + 1).collect()]
    if len(listed) > MOST_IDS:
        raise ValueError(f"more than {MOST_IDS} profile ids have the username {username!r}, so it is no single account")
    return sorted(listed)


def _belongs(table: str, username: str, ids: list[str]) -> Column:
    """Whether a row of ``table`` holds data of the account; never NULL."""
    tests = []
    if table in TEXTS:
        names = [username, *ids]
        held = F.exists(_profiles(table), lambda p: F.coalesce((p["username"] == username), F.lit(False)) | F.coalesce(p["id"].isin(ids), F.lit(False)))
        tests.append(F.when(_may_hold(table, names), F.when(_is_object(table), held).otherwise(_mentions(table, names))))
    if table in FILES:
        tests.append(F.col(FILES[table]) == F.concat(F.lit(LANDING_PREFIX), object_file_name(F.lit(username))))
    if table in BY_ID + BY_USERNAME:
        tests.append(F.col("username") == username)
    if table in BY_ID:
        tests.append(F.col("id").isin(ids))
    belongs = F.lit(False)
    for test in tests:
        belongs = belongs | F.coalesce(test, F.lit(False))
    return belongs


def erase_account(tables: dict[str, DataFrame], username: str, path: str) -> list[tuple[str, int, int]]:
    """Write each of ``tables`` anew under ``path`` without the account's rows; returns name, rows removed and rows kept.

    A row goes if a profile in it has ``username`` or an id that any profile
    with that name has; in silver and gold, where people share short ids, only
    the name counts. Rows about the account's landed file go too, and so do
    texts that are no JSON object but contain the name or one of the ids. All
    other rows stay as they are. The given tables aren't touched: put the new
    ones in their place once all are written. Erasing again removes nothing.
    """
    if not username:
        raise ValueError("an empty username names no account")
    ids = account_ids(tables, username)
    counts = []
    for name, rows in tables.items():
        seen = Observation(f"erase_{name}")
        marked = rows.withColumn("__belongs", _belongs(name, username, ids))
        marked = marked.observe(seen, F.count_if("__belongs").alias("removed"), F.count_if(~F.col("__belongs")).alias("kept"))
        marked.where(~F.col("__belongs")).drop("__belongs").write.parquet(f"{path}/{name}.parquet")
        counts.append((name, seen.get["removed"], seen.get["kept"]))
    return counts
