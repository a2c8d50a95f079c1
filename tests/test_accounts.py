"""Customers behind linked profiles, and the erasure of one account, on rows made up here."""

import json

import pytest
from pyspark.sql import functions as F

from stratiform.plans import erasure, people


def test_links_carry_on_through_chains_and_hot_usernames(spark):
    chain = [{"id": f"c{i:02}", "email": f"{i // 2}@Example.com" if i % 2 else f"{i // 2}@example.COM", "username": f"u{(i + 1) // 2}"} for i in range(30)]
    hot = [{"id": f"h{i:03}", "username": "shared"} for i in range(200)]
    alone = [
        {"id": "a1", "email": "", "username": ""}, {"id": "a2", "email": None, "username": ""}, {"id": "a3", "email": "same"}, {"id": "a4", "username": "same"},
        {"id": "a5", "email": "É"}, {"id": "a6", "email": "é"}, {"id": "a7", "email": "É"}, {"id": "", "username": "no id but an empty one"},
    ]
    ignored = [{"email": "0@example.com", "username": "shared"}, {"id": None, "username": "u1"}, ["a1"]]
    values = [json.dumps(p).encode() for p in chain + hot + alone + ignored + hot[:3]] + [b"", None, b'\xff{"id": "x"}', b"{'id': 'x'}"]
    got = people.linked_accounts(spark.createDataFrame([(v,) for v in values], "value binary")).collect()
    want = [(p["id"], "c00", 30) for p in chain] + [(p["id"], "h000", 200) for p in hot] + [(p["id"], p["id"], 1) for p in alone]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_messages_have_no_customers(spark):
    assert people.linked_accounts(spark.createDataFrame([], "value binary")).isEmpty()


def account_tables(spark):
    """Each table's rows carry, in column ``goes``, whether they belong to the account 'gone'."""
    def profile(i, name):
        return json.dumps({"id": i, "username": name})

    def body(*logins):
        return json.dumps({"results": [{"login": {"uuid": i, "username": name}} for i, name in logins]})

    documents = [
        (profile("id-1", "gone"), True), (profile("id-1", "renamed"), True), (profile("id-2", None), True), (profile("id-3", "Gone"), False), (profile(None, None), False),
        ('{"id": "id-4", "username": "g\\u006fne"}', True), ('{"id": "id-5", "note": "gone"}', False), ('{"id": "id-1', True), ("[gone]", True), ("", False),
    ]
    return {
        "api_responses": spark.createDataFrame([
            (body(("id-2", "gone"), ("x", "y")), True), (body(("x", "y"), ("id-4", None)), True), (body(("x", "y")), False), (body(), False), ("<p>gone</p>", True), (None, False),
            ('{"results": ["odd", {"login": {"uuid": "id-2"}}]}', True), ('{"error": "gone"}', False),
        ], "body string, goes boolean"),
        "profile_messages": spark.createDataFrame([(t.encode(), g) for t, g in documents] + [(b"\xff\xfegone", True), (b"\xff", False), (None, False)], "value binary, goes boolean"),
        "landed_objects": spark.createDataFrame([(t, "p", g) for t, g in documents] + [("{}", "customer_details/gone.json", True)], "content string, path string, goes boolean"),
        "staged_docs": spark.createDataFrame([(t, "p", g) for t, g in documents * 2], "raw string, file_name string, goes boolean"),
        "staging_load_docs": spark.createDataFrame([(t, None, g) for t, g in documents], "raw string, file_name string, goes boolean"),
        "bronze_details": spark.createDataFrame([("id-6", "gone", True), ("id-1", None, True), (None, "gone", True), ("id-3", "x", False), (None, None, False)], "id string, username string, goes boolean"),
        "silver_details": spark.createDataFrame([("id-1", "x", False), ("id-1", "gone", True), (None, None, False)], "id string, username string, goes boolean"),
        "gold_details": spark.createDataFrame([], "id string, username string, goes boolean"),
        "load_log": spark.createDataFrame([("customer_details/gone.json", True), ("customer_details/gone2.json", False)] * 2, "file_name string, goes boolean"),
    }


def test_erasure_removes_the_account_and_nothing_else(spark, scratch):
    tables = account_tables(spark)
    counts = erasure.erase_account(tables, "gone", f"{scratch}/first")
    left = {name: spark.read.parquet(f"{scratch}/first/{name}.parquet") for name in tables}
    for name, removed, kept in counts:
        goes = tables[name].where("goes").count()
        assert (name, removed, kept) == (name, goes, tables[name].count() - goes)
        stays = tables[name].where(~F.col("goes"))
        assert sorted(map(str, left[name].collect())) == sorted(map(str, stays.collect())), name
    again = erasure.erase_account(left, "gone", f"{scratch}/second")
    assert [(name, removed) for name, removed, _ in again] == [(name, 0) for name in tables]


def test_names_of_no_single_account_are_refused(spark, scratch, monkeypatch):
    monkeypatch.setattr(erasure, "MOST_IDS", 3)
    with pytest.raises(ValueError, match="no single account"):
        erasure.erase_account(account_tables(spark), "gone", scratch)
    with pytest.raises(ValueError, match="empty"):
        erasure.erase_account({}, "", scratch)
