"""From raw documents to training shards.

Documents without a recognisable language go, one document of each class of
near-duplicates stays, documents that hold benchmark items go, the sources are
mixed to their target weights, and what is left is dealt out to shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.llm import jobs
from stratiform.llm.decontamination import find_contained
from stratiform.llm.language import UNDETERMINED, identify_languages, learn_languages
from stratiform.llm.mixing import mix_sources, word_count
from stratiform.llm.near_duplicates import duplicate_classes
from stratiform.llm.sharding import assign_shards
from stratiform.session import written
from stratiform.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; a missing label is filled in."""
    model = learn_languages(docs.filter(~jobs.held_out(F.col("doc_id"))))
    found = identify_languages(docs, model, columns=("__lang", "__score")).filter(F.col("__lang") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "__lang")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id, and one of several equal rows."""
    copies = duplicate_classes(docs, jobs.SIMILARITY).filter("doc_id != class_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns).distinct()  # too many for a broadcast


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_contained(docs, read_table(spark, folder, "benchmark"), jobs.CONTAINMENT).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; some sources give each twice, others only a part."""
    # Ids can be null or repeated. To the mix, rows of one id, source and size are alike: each takes one of their counts.
    named = docs.withColumn("__id", F.struct("doc_id", "source"))
    mix = mix_sources(named, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS, id_column="__id").filter("size > 0")
    times = mix.groupBy(F.struct("__id", "size").alias("__key")).agg(F.collect_list((F.col("taken") / F.col("size")).cast("int")).alias("__times"))
    keyed = named.withColumn("__key", F.struct("__id", word_count(F.col("text")).alias("size")))
    row = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    counted = keyed.join(written(times, "mix").hint("merge"), "__key").withColumn("__row", row).withColumn("__take", F.expr("__times[__row - 1]"))
    return counted.filter("__take > 0").withColumn("__time", F.explode(F.sequence(F.lit(1), "__take"))).select(docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard each is stored in."""
    return assign_shards(docs, "doc_id", jobs.SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage-" + name.replace(" ", "-"))
    return docs
