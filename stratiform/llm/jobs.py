"""The operators of this package applied to the tables of a deployment.

Each job takes a session and the folder of the tables, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.collocations import find_collocations
from stratiform.llm.decontamination import find_contained
from stratiform.llm.fill_in_middle import rearrange, restored
from stratiform.llm.html_text import extract_text
from stratiform.llm.language import identify_languages, learn_languages
from stratiform.llm.mixing import mix_sources
from stratiform.llm.near_duplicates import duplicate_classes
from stratiform.llm.neighbours import nearest_neighbours
from stratiform.llm.secrets import find_secrets, learn_strings, ordinary_strings, random_strings, span_list
from stratiform.llm.sharding import assign_shards
from stratiform.llm.token_counts import count_tokens
from stratiform.llm.warc import archive_pages
from stratiform.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]
# Weights that the sources, in order of their names, use in turn; words of the mix for each word there is; most uses of a document.
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = [5, 2, 1], 1.5, 2
SIMILARITY = CONTAINMENT = 0.8
# Labelled strings that secrets are learnt from: random ones, and the words of about so many documents.
RANDOM_STRINGS, ORDINARY_DOCUMENTS = 20_000, 1_000
# From it and a document's id follow where its middle lies and which form it takes.
REARRANGING_SEED = 7


def held_out(doc_id: Column) -> Column:
    """Documents that language identification never learns from: a third, by id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the shard it is stored in."""
    return assign_shards(read_table(spark, folder, "documents"), "doc_id", SHARDS)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_contained(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), CONTAINMENT)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece length of every document."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived as a WARC record, as read back from the archives."""
    return archive_pages(read_table(spark, folder, "pages"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(read_table(spark, folder, "documents"), SIMILARITY)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in every document.

    The digest covers the kinds that a pattern alone defines; the list of spans has all.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    share = ORDINARY_DOCUMENTS / max(1, docs.count())
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < int(share * 2**40))
    scores = learn_strings(ordinary_strings(sample).unionByName(random_strings(spark, RANDOM_STRINGS)))
    found = find_secrets(docs, scores)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterned = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex", "random")),
        F.sha2(span_list(patterned), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle last, as digests of what it becomes and of what that is turned back into."""
    docs = rearrange(read_table(spark, folder, "documents").select("doc_id", "text"), REARRANGING_SEED)
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return find_collocations(read_table(spark, folder, "documents"))
