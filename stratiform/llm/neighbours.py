"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves space again and again at the hyperplane between two sampled
vectors. A query walks all trees at once through one priority queue, always
into the branch nearest to it, until it has met enough leaves. The vectors of
those leaves are then compared exactly. Nearness is the inner product: vectors
get one more component that makes their lengths equal, which turns the largest
inner product into the smallest angle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import ship_package, written

# Parts that the ids of one vector are ranked in, so that no group is ranked by one task.
RANK_PARTS = 64


@dataclass
class Tree:
    """Nodes by number: hyperplanes (normal, offset) with two children each; a child below zero is leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.full(len(vectors), 0 if len(self.normals) else -1)
        while (moving := np.flatnonzero(at >= 0)).size:
            nodes = at[moving]
            side = np.einsum("ij,ij->i", vectors[moving], self.normals[nodes]) > self.offsets[nodes]
            at[moving] = self.children[nodes, side.astype(int)]
        return -1 - at


def grow_tree(sample: np.ndarray, leaf_rows: float, random: np.random.Generator) -> Tree:
    """A tree over ``sample`` whose leaves hold up to ``leaf_rows`` of its vectors."""
    normals, offsets, children = [], [], []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            for _ in range(5):  # two equal vectors have no plane between them
                a, b = sample[random.choice(rows, 2, replace=False)]
                normal = a - b
                offset = normal @ (a + b) / 2
                side = sample[rows] @ normal > offset
                if side.any() and not side.all():
                    node = len(normals)
                    normals.append(normal)
                    offsets.append(offset)
                    children.append([0, 0])
                    children[node] = [grow(rows[~side]), grow(rows[side])]
                    return node
        leaves += 1
        return -leaves

    grow(np.arange(len(sample)))
    return Tree(np.array(normals).reshape(len(normals), sample.shape[1]), np.array(offsets), np.array(children, int).reshape(-1, 2))


def nearest_leaves(trees: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The first ``count`` (tree, leaf) that one priority queue over all trees meets."""
    margins = [t.normals @ query - t.offsets for t in trees]
    queue = [(-np.inf, i, 0 if len(t.normals) else -1) for i, t in enumerate(trees)]
    heapq.heapify(queue)
    found = []
    while queue and len(found) < count:
        distance, tree, node = heapq.heappop(queue)
        if node < 0:
            found.append((tree, -1 - node))
            continue
        margin = margins[tree][node]
        below, above = trees[tree].children[node]
        heapq.heappush(queue, (max(distance, margin), tree, int(below)))
        heapq.heappush(queue, (max(distance, -margin), tree, int(above)))
    return found


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors that take part; those of another length than most don't."""
    whole = F.col(vector_column).cast("array<double>")
    infinite = [float("inf"), float("-inf"), float("nan")]
    rows = vectors.select(F.col(id_column).alias("id"), (whole).alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | x.isin(infinite)) & F.exists("vector", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return rows.filter(F.size("vector") == (sizes["n"] if sizes else 0))


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 4,
    leaf_rows: int = 4_096,
    search_share: float = 1.25,
    sample_rows: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest rows found for each row whose id meets ``is_query``, a condition on column ``id``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller id, a query's own id is left out.
    Vectors that are null, empty, zero, of another length than most, or hold a
    null or non-finite number take no part. Repeated ids are one row each. All
    rows are indexed; only the trees' planes come from a sample of up to about
    ``sample_rows``. A query meets ``search_share`` times as many leaves, over
    all trees, as one tree has. The default finds nine in ten neighbours even
    among vectors without any clusters; a tenth of it will do for most others.

    Equal vectors are searched once, with their ``k + 1`` smallest ids, as no
    list can hold more of them; so leaves stay small however often one repeats.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = written(_usable(vectors, id_column, vector_column).withColumn("vector_key", F.xxhash64("vector")), "vectors")
    part = F.pmod(F.xxhash64("id"), F.lit(RANK_PARTS))
    ids = rows.select("vector_key", "vector", "id").distinct().withColumn("part", part)
    for keys in (["vector_key", "vector", "part"], ["vector_key", "vector"]):
        ids = ids.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))).filter(F.col("n") <= k + 1)
    distinct = written(
        ids.groupBy("vector_key", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("first", F.col("ids")[0]), "distinct-vectors"
    )
    queried = rows.filter(is_query)
    asked = queried.select("vector_key", "vector").distinct()

    total = distinct.count()
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = distinct.agg(F.max(norm)).head()[0] or 0.0
    draw = F.pmod(F.xxhash64(F.lit(seed), "vector_key"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(1, total)))
    sample = np.array([r[0] for r in distinct.filter(draw).orderBy("first").select("vector").toLocalIterator()], float)
    sample = _level(sample if total else np.zeros((0, 1)), longest)
    random = np.random.default_rng(seed)
    forest = [grow_tree(sample, max(2.0, leaf_rows * len(sample) / max(1, total)), random) for _ in range(trees)]
    leaves = max(1, round(search_share * np.mean([len(t.normals) + 1 for t in forest])))
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = _level(np.stack(batch["vector"]), longest)
                for i, tree in enumerate(shared.value):
                    yield batch.assign(tree=i, leaf=tree.leaves(points))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                met = [nearest_leaves(shared.value, np.append(v / np.linalg.norm(v), 0.0), leaves) for v in batch["vector"]]
                out = batch.loc[batch.index.repeat([len(m) for m in met])]
                yield out.assign(tree=[t for m in met for t, _ in m], leaf=[n for m in met for _, n in m])

    def compare(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        near = []
        if len(queries) and len(members):
            points, first = np.stack(members["vector"]), members["first"].to_numpy()
            kept = min(k + 1, len(first))
            for at in range(0, len(queries), 512):
                scores = np.stack(queries["vector"].iloc[at : at + 512]) @ points.T
                for row, least in zip(scores, -np.partition(-scores, kept - 1, axis=1)[:, kept - 1], strict=True):
                    top = np.flatnonzero(row >= least)
                    top = top[np.lexsort((first[top], -row[top]))[:kept]]
                    near.append((first[top], row[top]))
        lists = {name: pd.Series([n[i] for n in near], dtype=object) for i, name in enumerate(("firsts", "scores"))}
        return pd.DataFrame({"query": queries["query"].to_numpy()[: len(near)], **lists})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query, firsts, scores in zip(batch["query"], batch["firsts"], batch["scores"], strict=True):
                best = dict(zip(np.concatenate(firsts).tolist(), np.concatenate(scores).tolist(), strict=True))
                out += [(query, first, score) for first, score in sorted(best.items(), key=lambda x: (-x[1], x[0]))[: k + 1]]
            yield pd.DataFrame(out, columns=["query", "first", "score"])

    placed = distinct.select("first", "vector").mapInPandas(place, "first long, vector array<double>, tree int, leaf int")
    sought = asked.join(distinct, ["vector_key", "vector"]).select(F.col("first").alias("query"), "vector")
    visited = sought.mapInPandas(visit, "query long, vector array<double>, tree int, leaf int")
    found = (
        visited.groupBy("tree", "leaf").cogroup(placed.groupBy("tree", "leaf"))
        .applyInPandas(compare, "query long, firsts array<long>, scores array<double>")
        .groupBy("query").agg(F.collect_list("firsts").alias("firsts"), F.collect_list("scores").alias("scores"))
        .mapInPandas(merge, "query long, first long, score double")
    )
    # The list of each queried vector, long enough for any of its ids to leave itself out.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    lists = (
        found.join(distinct.select("first", "ids"), "first").select("query", "score", F.explode("ids").alias("id"))
        .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("list"))
        .join(distinct.select(F.col("first").alias("query"), "vector_key", "vector"), "query")
    )
    lists = written(lists.select("vector_key", "vector", "list"), "neighbour-lists")
    own = queried.select("vector_key", "vector", F.col("id").alias("query_id")).distinct()
    others = F.slice(F.filter("list", lambda x: x["id"] != F.col("query_id")), 1, k)
    return own.join(lists, ["vector_key", "vector"]).select("query_id", F.posexplode(others).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias("vec_id"), F.col("near.score").alias("score")
    )


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, so that all have the squared length ``longest``."""
    rest = np.sqrt(np.maximum(0.0, longest - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest]) / np.sqrt(longest or 1.0)
