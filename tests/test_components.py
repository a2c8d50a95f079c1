import random

from pyspark.sql import functions as F

from stratiform.operators import components, connected_components, join_dealt_anew, joined_components


def expected(links):
    roots = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(roots[a], roots[b])
            changed |= roots[a] != low or roots[b] != low
            roots[a] = roots[b] = low
    return {node: root for node, root in roots.items() if node != root}


def test_every_node_gets_the_smallest_it_is_connected_to(spark):
    random.seed(3)
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(1_000, 1_000 + i) for i in range(1, 30)]
    scattered = [(random.randint(100, 200), random.randint(100, 200)) for _ in range(60)]
    links = chain + hub + scattered + hub[:5] + [(500, 500)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.root for row in found} == expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_each_round_writes_one_table(spark, monkeypatch):
    tables, rounds = [], []
    written, are_stars = components.written, components._are_stars
    monkeypatch.setattr(components, "written", lambda df, purpose: tables.append(purpose) or written(df, purpose))
    monkeypatch.setattr(components, "_are_stars", lambda edges: rounds.append(1) or are_stars(edges))
    links = [(i, i + 1) for i in range(1, 20)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.root for row in found} == expected(links)
    assert len(rounds) > 1 and len(tables) == len(rounds)


def test_further_links_join_components(spark):
    random.seed(6)
    some = lambda n: [(random.randint(1, 150), random.randint(1, 150)) for _ in range(n)]
    first, further = some(60), [*some(25), (400, 401), (401, 3), (7, 7)]
    frame = lambda links: spark.createDataFrame(links, "a long, b long")
    roots = connected_components(frame(first))
    found = joined_components(roots, frame(further)).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.root for row in found} == expected(first + further)
    same = joined_components(roots, frame([])).collect()
    assert {row.node: row.root for row in same} == expected(first)


def test_rows_are_dealt_anew_to_join_their_groups(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 90, 0).otherwise(F.col("id")).alias("key"), "id")
    groups = rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    joined = join_dealt_anew(rows, groups.hint("merge"), ["key"])
    assert joined.columns == ["key", "id", "n"]
    assert sorted(joined.collect()) == [(0, i, 90) for i in range(90)]
    # One exchange for the groups, then one for each side of the join.
    assert joined._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 1
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("hashpartitioning(key") == 3
