"""Reports on people, growing staging tables, packed landing files and small loads, on rows built here or odd ones."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stratiform.operators import anti_join, not_in, value_versions
from stratiform.plans import jobs, loads, people
from stratiform.plans.layers import LayerStore
from tests.conftest import data_folder
from tests.test_incremental_loads import doc


def strict_object(text):
    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    try:
        found = json.loads(text, object_pairs_hook=once)
    except (ValueError, TypeError):
        return {}
    return found if isinstance(found, dict) else {}


def test_versions_of_a_hot_key_span_tasks(spark):
    # One id has most rows, so it fills several tasks; values repeat, return and are null.
    rows = [("hot" if i % 5 else f"p{i % 7}", i, [None, "a", "b"][i // 13 % 3], None if i % 90 < 60 else "x", i % 11) for i in range(600)] + [(None, 900, "a", "x", 1)]
    df = spark.createDataFrame(rows, "id string, at long, email string, phone string, t long").repartition(5)
    want, series = [], defaultdict(list)
    for key, at, *values, t in rows:
        if key:
            series[key].append((at, tuple(values), t))
    for key, events in series.items():
        runs = []
        for at, values, t in events:
            if runs and runs[-1][0] == values:
                runs[-1][2:4] = [at, runs[-1][3] + 1]
            else:
                runs.append([values, at, at, 1, t])
        want += [(key, i + 1, *values, first, last, n, t, i + 1 == len(runs)) for i, (values, first, last, n, t) in enumerate(runs)]
    assert sorted(map(str, map(tuple, value_versions(df, "id", "at", ["email", "phone"], "t").collect()))) == sorted(map(str, want))
    assert value_versions(df.limit(0), "id", "at", ["email"], "t").count() == 0


def test_contact_history_counts_every_message_with_an_id(spark):
    got = jobs.contact_history(spark, data_folder("odd")).collect()
    messages = Counter()
    for row in spark.read.parquet(data_folder("odd") + "/profile_messages.parquet").select("value").collect():
        try:
            messages[strict_object(bytes(row["value"]).decode()).get("id")] += 1
        except (UnicodeDecodeError, TypeError):
            pass
    del messages[None]
    counted = Counter()
    for row in got:
        counted[row["id"]] += row["messages"]
    assert counted == messages and sum(r["current"] for r in got) == len(messages)


def test_people_are_traced_as_a_plain_count_does(spark):
    tables = {name: spark.read.parquet(f"{data_folder('odd')}/{name}.parquet").collect() for name in (
        "profile_messages", "landed_objects", "staged_docs", "bronze_details", "silver_details", "gold_details")}

    def text(value):
        try:
            return bytes(value).decode() if value is not None else None
        except UnicodeDecodeError:
            return None

    counts = defaultdict(lambda: [0] * 6)
    documents = (("profile_messages", lambda r: text(r["value"])), ("landed_objects", lambda r: r["content"]), ("staged_docs", lambda r: r["raw"]))
    for place, (name, document) in enumerate(documents):
        for row in tables[name]:
            person = strict_object(document(row)).get("id")
            if person is not None:
                counts[person][place] += 1
    names = defaultdict(set)
    for row in tables["bronze_details"]:
        if row["id"] is not None:
            counts[row["id"]][3] += 1
            names[row["id"]].add(row["username"])
    for person, found in counts.items():
        for place, name in ((4, "silver_details"), (5, "gold_details")):
            found[place] = sum(r["id"] == person[:5] and r["username"] is not None and r["username"] in names[person] for r in tables[name])
    got = {r["id"]: list(r)[1:] for r in jobs.trace_people(spark, data_folder("odd")).collect()}
    assert got == dict(counts) and got


def test_runs_by_commit_add_what_full_rechecks_would(spark, scratch):
    day = lambda d, hour=12: dt.datetime(2024, 3, d, hour, tzinfo=dt.timezone.utc)
    # Load 1 commits after load 2, 4 never does, and 5 brings nothing new.
    source_loads = spark.createDataFrame([(1, day(3)), (2, day(1)), (3, day(2, 23)), (4, None), (5, day(4)), (6, day(5))], "load_id long, committed_at timestamp")
    held = {1: ["aaaaa1", "ccccc1"], 2: ["aaaaa1", "aaaaa1", "bbbbb1"], 3: ["bbbbb1", "bbbbb2", None], 4: ["zzzzz1"], 5: ["aaaaa1"], 9: ["yyyyy1"]}
    documents = spark.createDataFrame([(load, f"customer_details/{i}.json", doc(i)) for load, ids in held.items() for i in ids], "load_id long, file_name string, raw string")
    store = LayerStore(spark, f"{scratch}/once").create()
    got = loads.runs_by_commit(store, source_loads, documents, f"{scratch}/export")

    again, want = LayerStore(spark, f"{scratch}/recheck").create(), []
    commits = {load: at for load, at in source_loads.collect() if at}
    for run in sorted({at.astimezone(dt.timezone.utc).date() for at in commits.values()}):
        today = [load for load, at in commits.items() if at.astimezone(dt.timezone.utc).date() == run]
        new = documents.where(F.col("load_id").isin(today)).select("raw", "file_name", F.lit(None).cast("timestamp"))
        again.append("staging", new)
        report = loads.medallion_run(again, incremental=False)
        want.append((run, len(today), new.count(), report.bronze, report.silver, report.gold))
    assert got == want
    assert [r[3] for r in got] == [3, 1, 1, 0, 0]
    for table in ("bronze", "silver", "gold"):
        assert store.scan(table).exceptAll(again.scan(table)).isEmpty() and store.scan(table).count() == again.scan(table).count()


def test_packed_files_keep_documents_and_paths(spark, scratch):
    # Made-up files: over several lines, with text like a packed line's own, and malformed ones.
    contents = ['{"id":\r\n "a",\n"x": 1.10}', '{"id": "\\n ,\\"document\\": é"}', '[1, 2]', '{"id": "a"', "{'id': 1}", "", '{"id": 1} more', '{"id": "a"}', '{"id": "a"}']
    paths = [f'customer_details/{i},"document":.json' for i in range(len(contents))]
    at = dt.datetime(2024, 3, 1, 0, 0, 0, 123456)
    rows = [(p, at, len(c), c) for p, c in zip(paths, contents, strict=True)]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content string").write.parquet(f"{folder}/landed_objects.parquet")
    spark.read.parquet(data_folder("odd") + "/load_log.parquet").write.parquet(f"{folder}/load_log.parquet")
    got = {r["file_name"]: json.loads(r["raw"]) for r in jobs.compact_landing(spark, folder).collect()}
    assert got == {p: json.loads(c) for i, (p, c) in enumerate(zip(paths, contents, strict=True)) if i not in (3, 4, 5, 6)}


def test_small_loads_leave_the_target_where_it_is(spark, scratch):
    for name, ids in (("plain", ["k1", "k2"] * 60), ("null", [None, *["k1"] * 60]), ("empty", [])):
        spark.createDataFrame([(i,) for i in ids], "id string").write.parquet(f"{scratch}/{name}")
        target = spark.read.parquet(f"{scratch}/{name}")
        source = spark.createDataFrame([("k1", 1), ("new", 2), ("new", 3), (None, 4)], "id string, n long")
        assert anti_join._is_few(source, target) == (name != "empty")
        want = {"plain": [2, 3], "null": [], "empty": [1, 2, 3, 4]}[name]
        kept = not_in(source, F.col("id"), target)
        assert sorted(r["n"] for r in kept.collect()) == want
    kept = not_in(source, F.col("id"), spark.read.parquet(f"{scratch}/plain"))
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
