import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from stratiform.llm import warc
from stratiform.operators import connected_components
from stratiform.llm.near_duplicates import _first_candidates, _Hasher, aligned_similarity, duplicate_classes, labelled_shingles
from stratiform.llm.neighbours import nearest_neighbours


def test_archives_hold_every_page_and_refer_to_equal_payloads(spark, scratch):
    long = "é" * 600
    rows = [(1, "http://a/x y\r\nEvil: 1", long), (2, None, long), (3, "http://b", long + "!"), (4, "http://c", "s"), (5, "http://d", "s"), (6, "", None), (7, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("other"))
    got = {r["page_id"]: r for r in warc.archive_pages(pages, scratch + "/w").collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        body = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
    assert {p: r["refers_to"] for p, r in got.items() if r["record_type"] == "revisit"} == {1: 7, 2: 7}
    read = spark.read.format("warc").load(scratch + "/w")
    responses = read.filter("record_type = 'response'")
    assert {bytes(r["payload"]).decode() for r in responses.collect()} == {long, long + "!", "s", ""}
    assert read.filter("target_uri LIKE 'http://a/%'").head()["target_uri"] == "http://a/x%20y%0D%0AEvil:%201"
    assert read.filter("record_id IN ('urn:page:4', 'urn:page:5') AND payload_bytes = 1").count() == 2
    assert warc.archive_pages(pages.limit(0), scratch + "/none").count() == 0


def test_archives_of_lost_tasks_are_not_read(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    warc.archive_pages(pages, scratch).count()
    with open(scratch + "/part-left.warc", "wb") as file:
        file.write(b"WARC/1.1\r\nWARC-Type: resp")
    assert spark.read.format("warc").load(scratch).count() == 1


def test_components_of_chains_stars_and_cycles(spark):
    random.seed(4)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    random.shuffle(links)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 160)} | {201: 200, 202: 200}


def shingle_similarity(a, b):
    a, b = (labelled_shingles(_Hasher().words(t)) for t in (a, b))
    return len(np.intersect1d(a, b)) / max(1, len(np.union1d(a, b)))


def test_classes_match_a_comparison_of_all_pairs(spark):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(2_000)]
    shared = random.choices(vocabulary, k=60)
    texts = []
    for group in range(25):
        text = random.choices(vocabulary, k=random.choice([8, 100, 400])) + shared * (group % 2)
        for _ in range(random.choice([1, 2, 12])):
            copy = list(text)
            for _ in range(random.randint(0, len(text) // 80)):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["Ones, TWO three.", "ones two three", "!!", "! !", None, "", "   "]
    rows = list(enumerate(texts, start=1))
    root = {i: i for i, _ in rows}
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in rows:
        for j, b in rows[i:]:
            same = "".join((a or "").split()) == "".join((b or "").split()) != ""
            if a and b and (same or shingle_similarity(a, b) >= 0.8):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    df = spark.createDataFrame([*rows, (None, "x")], "doc_id long, text string").withColumn("id", F.lit("other"))
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(df).collect()}
    assert got == {i: find(i) for i, _ in rows}
    assert duplicate_classes(df.limit(0)).count() == 0


def test_classes_that_share_a_rare_shingle_are_first_compared_with_one_text(spark):
    rows = [(shingle, i, i // 2, 100, (i + shingle) % 60) for shingle in (1, 2) for i in range(60)]
    places = spark.createDataFrame(rows, "shingle long, id long, root long, size long, place int")
    pairs = {(r["a"], r["b"]) for r in _first_candidates(places).collect()}
    # Text 59 has shingle 1 first, text 58 has shingle 2 first; each meets the other 29 classes once.
    assert len(pairs) == 58 and all(a in (58, 59) or b in (58, 59) for a, b in pairs)


def test_pairs_among_many_texts_on_one_template_are_found(spark):
    random.seed(8)
    fresh = lambda n: [f"w{random.randrange(10**9)}" for _ in range(n)]
    template, rows = fresh(300), []
    for pair in range(300):
        both = fresh(16)
        rows += [(2 * pair + k, " ".join(template + both + fresh(33))) for k in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: r["class_id"] for r in duplicate_classes(df).collect()} == {i: i - i % 2 for i in range(600)}


def test_alignment_heeds_order():
    words = _Hasher().words(" ".join(f"w{i}" for i in range(200)))
    a = labelled_shingles(words)
    assert aligned_similarity(a, a, 0.8) == 1
    assert aligned_similarity(a, labelled_shingles(np.concatenate([words[100:], words[:100]])), 0.8) == 0
    assert len(np.unique(labelled_shingles(np.repeat(words[:1], 50)))) == 46


def test_word_hashes_are_those_of_single_words():
    hasher = _Hasher()
    text = "Über den  Wolken, 12 x"
    assert hasher.words(text).tolist() == [hasher.words(w)[0] for w in text.replace(",", "").split()]


def test_neighbours_against_brute_force(spark):
    random_numbers = np.random.default_rng(6)
    vectors = random_numbers.normal(size=(600, 8)).astype(np.float32)
    vectors[200:400] = vectors[200]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1_000, None), (1_020, [0.0] * 8), (1_040, [float("nan")] + [1.0] * 7), (1_060, [None] + [1.0] * 7), (1_080, [1.0]), (None, [1.0] * 8), (1_100, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit("other"))
    scores = vectors.astype(float) @ vectors.astype(float).T

    def found(**how):
        got = {}
        for r in nearest_neighbours(df, F.col("id") % 20 == 0, k=5, **how).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
        return got

    want = {
        q: [(i, round(scores[q, i], 9)) for i in sorted((i for i in range(600) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:5]]
        for q in range(0, 600, 20)
    }
    assert found() == want
    few = found(leaf_rows=40)
    assert few.keys() == want.keys()
    assert sum(len(set(few[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    assert nearest_neighbours(df.limit(0), F.col("id") % 20 == 0).count() == 0
