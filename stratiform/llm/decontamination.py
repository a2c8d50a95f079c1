"""Finding benchmark items inside longer documents by size-partitioned MinHash containment search.

A signature of a whole document says nothing about thirty words in twenty
thousand, so the signatures are the items'. Items are partitioned by their
number of shingles. A partition's upper size bound and the least containment
say how many shingles of an item a document may lack at most; one MinHash
value more than that, and a document that holds the item must hold one of them.
Documents are candidates for the items whose values they hold. Candidates are
verified by exact shingle containment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.session import written

SHINGLE_WORDS = 5
# Rows of the items' table that are still broadcast: about 100 MB.
BROADCAST_ROWS = 3_000_000


def shingles(text: Column) -> Column:
    """64-bit hashes of the distinct runs of five words; case, punctuation and white space don't count."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(0)))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)]))

    # The outer array holds the hashes under a name, so that they aren't computed again for each run.
    return F.array_distinct(F.flatten(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), runs)))


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it is small enough; Spark shuffles both sides of the join if not."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_hashes(items: DataFrame, containment: float, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every shingle of every item: item, size, hash, and whether it is one of the item's MinHash values.

    The sizes' upper bounds are the powers of the square root of 2; each
    partition takes as many values as its bound calls for.
    """
    sized = items.select(F.col(id_column).alias("item"), F.array_sort(shingles(F.col(text_column))).alias("hashes"))
    bound = F.floor(F.pow(F.lit(2.0), F.ceil(2 * F.log2(F.size("hashes"))) / 2) + 1e-9)
    values = F.floor(bound * (1 - containment) + 1e-9) + 1
    return sized.filter(F.size("hashes") > 0).select(
        "item", F.size("hashes").alias("size"), values.alias("values"), F.posexplode("hashes").alias("at", "hash")
    ).withColumn("signature", F.col("at") < F.col("values")).drop("at", "values")


def find_contained(
    docs: DataFrame, items: DataFrame, containment: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``containment`` or more.

    Returns ``id_column``, ``item_column``, n_shingles (distinct, of the
    item), n_found and containment, one row for each pair. Null texts hold
    nothing. Items of fewer than five words are never found: they would be in
    everything. Rows without an id are left out, and rows that share an id count as one
    document or item; other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    known = written(item_hashes(items.filter(F.col(item_column).isNotNull()), containment, item_column, item_text_column), "item-shingles")
    texts = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("body"))
    signatures = known.filter("signature").select("item", "hash").distinct()
    # An item's MinHash values are its smallest, so larger ones of a document need no look.
    largest = signatures.agg(F.max("hash")).head()[0]
    low = F.filter(shingles(F.col("body")), lambda h: h <= F.lit(largest).cast("long"))
    candidates = written(
        texts.select("doc", F.explode(low).alias("hash")).join(_small(signatures), "hash").select("doc", "item").distinct(), "leak-candidates"
    )
    suspects = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    held = suspects.select("doc", F.explode(shingles(F.col("body"))).alias("hash")).join(_small(known.select("item", "size", "hash").distinct()), "hash")
    return (
        held.distinct().groupBy("doc", "item", "size").agg(F.count("*").alias("found"))
        .filter(F.col("found") >= F.ceil(F.col("size") * F.lit(containment) - 1e-9))
        .join(candidates, ["doc", "item"], "left_semi")
        .select(
            F.col("doc").alias(id_column), F.col("item").alias(item_column), F.col("size").alias("n_shingles"),
            F.col("found").alias("n_found"), (F.col("found") / F.col("size")).alias("containment"),
        )
    )
