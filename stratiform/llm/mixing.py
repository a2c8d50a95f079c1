"""Mixing sources to target weights by fitting each source's word budget.

Each source gets a share of the mix by its weight. A source takes all its
documents as often as its target allows, and fills what remains with a subset:
documents are counted by exact length, each length gives its proportional
part, and a bounded knapsack over the remaining documents closes the gap.
Which documents of a length are taken depends on a seeded hash of their ids.
"""

from __future__ import annotations

import random
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import ship_package, written

# Words left to the knapsack once every length has given its proportional part.
KNAPSACK_WORDS = 32_768
# Parts that the documents of one source and length are ranked in, so that no group is ranked by one task.
RANK_PARTS = 4_096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], budget: float, max_repeats: float
) -> dict[str | None, float]:
    """Words for each source: ``budget`` shared by weight, none above ``max_repeats`` times the source's size.

    What a source can't take is shared among the others by weight, again and
    again until no target is above its limit.
    """
    targets: dict[str | None, float] = {}
    open_sources = list(sizes)
    rest = budget
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if rest * weights[s] > max_repeats * sizes[s] * total]
        if not full:
            return targets | {s: rest * weights[s] / total if total else 0.0 for s in open_sources}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
        rest -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def knapsack(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many of each length to take so that their sum is the largest one possible up to ``budget``."""
    reached, everything = 1, (1 << (budget + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length, count in zip(lengths, counts, strict=True):
        left, part = min(count, budget // length), 1
        while left > 0 and not reached >> budget & 1:
            part = min(part, left)
            new = (reached << (part * length)) & everything & ~reached
            if new:
                steps.append((new, length, part))
                reached |= new
            left, part = left - part, part * 2
    total, taken = reached.bit_length() - 1, {}
    for new, length, part in reversed(steps):
        if new >> total & 1:
            taken[length] = taken.get(length, 0) + part
            total -= part * length
    return taken


def fit_lengths(lengths: list[int], counts: list[int], target: float, seed: int = 0) -> tuple[int, dict[int, int]]:
    """Whole repeats of every document, and the further documents to take of each length, to reach ``target`` words."""
    size = sum(n * c for n, c in zip(lengths, counts, strict=True))
    if not size:
        return 0, {}
    repeats = int(target // size)
    gap = round(target - repeats * size)
    taken = {n: gap * c // size for n, c in zip(lengths, counts, strict=True)}
    left = {n: c - taken[n] for n, c in zip(lengths, counts, strict=True)}
    gap -= sum(n * c for n, c in taken.items())
    order = sorted(lengths)
    random.Random(seed).shuffle(order)
    for n in order:
        if left[n] and gap - n >= KNAPSACK_WORDS:
            taken[n], left[n], gap = taken[n] + 1, left[n] - 1, gap - n
    usable = [n for n in order if left[n] and n <= gap]
    for n, c in knapsack(usable, [left[n] for n in usable], gap).items():
        taken[n] += c
    return repeats, taken


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | list[float],
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words a mix takes of each document.

    ``weights`` names a weight for every source, or lists weights that the
    sources, in code point order and null last, use in turn. The mix holds
    ``share`` times all words. Returns ``id_column``, size, source_size,
    target (of its source) and taken (words, repeats counted), one row for
    each row of ``docs``. Null and empty texts have size 0 and give nothing;
    null is a source of its own; equal rows stay apart, and runs with equal
    rows and seed agree. Other columns are ignored. Sources are
    few: their totals are gathered on Spark's driver, and one task fits a source by
    its distinct lengths.
    """
    ship_package(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(id_column))
    sized = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            word_count(F.col(text_column)).alias("size"),
            draw.alias("draw"),
        ).withColumns({"key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "part": F.pmod("draw", F.lit(RANK_PARTS))}),
        "mix-sizes",
    )
    parts = written(sized.groupBy("key", "size", "part").agg(F.count("*").alias("n")), "mix-parts")
    lengths = parts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    totals = {r["key"]: r["words"] for r in lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    keys = sorted(totals, key=lambda k: (k == "", k))
    if isinstance(weights, Mapping):
        by_key = {k: weights[k[1:] if k else None] for k in keys}
    else:
        by_key = {k: weights[i % len(weights)] for i, k in enumerate(keys)}
    targets = source_targets(totals, by_key, share * sum(totals.values()), max_repeats)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["size"] > 0]
        repeats, taken = fit_lengths(rows["size"].tolist(), rows["n"].tolist(), targets[key[0]], seed)
        return pd.DataFrame(
            {"key": key[0], "size": rows["size"], "repeats": repeats, "more": [taken[n] for n in rows["size"]]}
        )

    fitted = written(lengths.groupBy("key").applyInPandas(fit, "key string, size long, repeats long, more long"), "mix-fit")
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(fitted, ["key", "size"])
        .select("key", "size", "part", "repeats", (F.col("more") - F.col("before")).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "id"))
    chosen = sized.withColumn("rank", rank).join(quotas, ["key", "size", "part"], "left")
    copies = F.coalesce(F.col("repeats") + (F.col("rank") <= F.col("quota")).cast("long"), F.lit(0))
    by_source = docs.sparkSession.createDataFrame([(k, totals[k], float(targets[k])) for k in keys], "key string, source_size long, target double")
    return chosen.join(F.broadcast(by_source), "key").select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * copies).alias("taken")
    )
