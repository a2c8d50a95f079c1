"""Near-duplicate documents by order MinHash and banded alignment.

Texts are sequences of five-word shingles, each labelled with its occurrence
number so that repeats differ. A sketch value takes the few shingles with the
smallest hashes and keeps their order in the text: texts that share one agree
in content and order, as texts a few edits apart do. Documents that share a
sketch value are candidates; the candidates' shingles are aligned. Where many
different texts share a sketch value, as texts on one template do, those with
rare shingles in common are candidates.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.operators import connected_components, join_dealt_anew, joined_components
from stratiform.session import ship_package, written

SHINGLE_WORDS = 5
# Sketch values of a text, and the shingles in each. Texts of similarity 0.8 share none once in about 100,000 pairs.
SKETCH_VALUES, ORDERED_SHINGLES = 16, 3
# Characters hashed at a time.
BLOCK_CHARS = 1_000_000
# Shingles are counted in 2 ** COUNTER_BITS counters.
COUNTER_BITS = 20

_BASE = 0x9E3779B97F4A7C15
_SEEDS = np.random.default_rng(0).integers(1, 2**63, SKETCH_VALUES, dtype=np.uint64)
# ASCII letters and digits, and all bytes of other characters.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Hasher:
    """Hashes of a text's words, all at once: differences of a running polynomial sum over its bytes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def words(self, text: str) -> np.ndarray:
        out = []
        text = text.lower()
        at = 0
        while at < len(text):
            end = at + BLOCK_CHARS
            if end < len(text):
                space = text.rfind(" ", at, end)
                end = space if space > at else end
            out.append(self._block(text[at:end]))
            at = end
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def _block(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        if len(self.up) < len(data):
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(pow(_BASE, -1, 2**64), 2 * len(data))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _IN_WORD[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return _mixed((sums[ends] - sums[starts]) * self.down[starts])


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """A number for each run of five words and its occurrence; fewer words are one run."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = _mixed(runs * np.uint64(31) + words[k : len(words) - width + 1 + k])
    order = np.argsort(runs, kind="stable")
    first = np.flatnonzero(np.append(True, runs[order][1:] != runs[order][:-1]))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    return _mixed(runs + occurrence * np.uint64(_BASE))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each hash function the shingles with the smallest hashes, in text order, as one number."""
    kept = min(ORDERED_SHINGLES, len(shingles))
    out = []
    for seeds in np.array_split(_SEEDS, max(1, min(SKETCH_VALUES, SKETCH_VALUES * len(shingles) // BLOCK_CHARS))):
        hashes = _mixed(shingles[None, :] ^ seeds[:, None])
        smallest = np.sort(np.argpartition(hashes, kept - 1, axis=1)[:, :kept], axis=1)
        value = np.zeros(len(seeds), np.uint64)
        for k in range(kept):
            value = _mixed(value * np.uint64(31) + shingles[smallest[:, k]])
        out.append(value)
    return np.concatenate(out)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that an alignment of two texts matches, divided by all there are in either; 0 if below ``least``.

    Texts that reach ``least`` differ in so few shingles that no match moves
    further than the band, so matches beyond it are left out.
    """
    band = (1 - least) / (1 + least) * (len(a) + len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]

    def similarity(matched: int) -> float:
        return matched / max(1, len(a) + len(b) - matched)

    if similarity(len(at_b)) < least:
        return 0.0
    if not (np.diff(at_b) > 0).all():
        tails: list[int] = []  # smallest end of an increasing run of each length
        for x in at_b.tolist():
            place = bisect_left(tails, x)
            tails[place : place + 1] = [x]
        at_b = tails
    found = similarity(len(at_b))
    return found if found >= least else 0.0


def _signatures(docs: DataFrame) -> DataFrame:
    """``id``, ``copy`` (the same for texts of equal words) and ``sketch`` of each document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _Hasher()
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"], batch["text"], strict=True):
                words = hasher.words(text or "")
                # Texts without words are copies if their other characters are; without any they are copies of nothing.
                content = words.tobytes() or "".join((text or "").split()).encode() or b"id %d" % number
                shingles = labelled_shingles(words)
                rows.append((number, hashlib.blake2b(content, digest_size=16).digest(), sketch(shingles).view(np.int64) if len(words) else []))
            yield pd.DataFrame(rows, columns=["id", "copy", "sketch"])

    return docs.mapInPandas(sign, "id long, copy binary, sketch array<long>")


def _candidates(bands: DataFrame, roots: DataFrame | None) -> DataFrame:
    """A pair for each document and the one that leads a bucket of equal sketch values; with ``roots``, for each class in the bucket."""
    if roots is None:
        members, leader = bands.withColumn("root", F.col("id")), F.min("id")
    else:
        members = bands.join(roots.withColumnRenamed("node", "id"), "id", "left").groupBy("band", "value", F.coalesce("root", "id").alias("root")).agg(F.max("id").alias("id"))
        leader = F.min_by("id", F.xxhash64("id", "band"))
    buckets = members.groupBy("band", "value").agg(leader.alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return join_dealt_anew(members, buckets, ["band", "value"]).filter("id != leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()


def _where_classes_meet(members: DataFrame, keys: list[str], more_than: int = 1) -> DataFrame:
    """The ``members`` in groups of equal ``keys`` that have several classes and ``more_than`` so many texts."""
    groups = members.groupBy(*keys).agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    return join_dealt_anew(members, groups.filter(f"low < high and n > {more_than}").select(*keys), keys, "left_semi")


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` fall to each counter."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _Hasher()
        counts = np.zeros(2**COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _counters(labelled_shingles(hasher.words(text))), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})

    found = texts.select("text").mapInPandas(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**COUNTER_BITS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` (id) with ``root``, the class of each."""
    return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each of ``texts`` (id, root, text) that other classes have among theirs, with their ``place``.

    Put in one order, the shingles of two texts that reach ``least`` have their
    first common one so early that enough can follow it. This holds for any
    order; with the rarest first, what a template gives to very many texts
    comes too late.
    """
    counts = _shingle_counts(texts)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _Hasher()
        for batch in batches:
            rows = []
            for number, root, text in zip(batch["id"], batch["root"], batch["text"], strict=True):
                shingles = labelled_shingles(hasher.words(text))
                first = np.lexsort((shingles, counts[_counters(shingles)]))[: int((1 - least) * len(shingles) + 1e-6) + 1]
                rows.append((number, root, len(shingles), shingles[first].view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "root", "size", "rarest"])

    found = texts.select("id", "root", "text").mapInPandas(rarest, "id long, root long, size long, rarest array<long>")
    places = written(found.select("id", "root", "size", F.posexplode("rarest").alias("place", "shingle")), "rare-shingles")
    return written(_where_classes_meet(places, ["shingle"]), "shared-shingles")


def _first_candidates(places: DataFrame) -> DataFrame:
    """For each shingle of ``places``, a pair of each class's text that has it earliest and the one of all that has.

    These have most shingles left to agree in.
    """
    members = places.groupBy("shingle", "root").agg(F.min(F.struct("place", "id")).alias("first"))
    leaders = members.groupBy("shingle").agg(F.min("first").alias("leader"))
    ids = F.col("first.id"), F.col("leader.id")
    return join_dealt_anew(members, leaders, ["shingle"]).select(F.greatest(*ids).alias("a"), F.least(*ids).alias("b")).filter("a != b").distinct()


def _rare_candidates(places: DataFrame, least: float) -> DataFrame:
    """All pairs of texts from different classes that can reach ``least``, by the ``places`` of their rarest shingles."""
    common = least / (1 + least)  # of both sizes together
    short = places.filter(f"size - place >= {2 * common} * size - 1e-6").select("shingle", *(F.col(c).alias(f"short_{c}") for c in ("id", "root", "size", "place")))
    return (
        places.join(short, "shingle")
        .filter("root != short_root and (short_size < size or short_size = size and short_id < id)")
        .filter(f"least(size - place, short_size - short_place) >= {common} * (size + short_size) - 1e-6")
        .select(F.greatest("id", "short_id").alias("a"), F.least("id", "short_id").alias("b")).distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose aligned similarity is ``least`` or more."""

    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hasher = _Hasher()
        for left, right in batches:
            yield pd.Series([
                aligned_similarity(*(labelled_shingles(hasher.words(text)) for text in pair), least) for pair in zip(left, right, strict=True)
            ], dtype=float)

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").filter(similarity("text_a", "text_b") > 0).select("a", "b")


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text", rounds: int = 2) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns ``id_column`` and class_id, the smallest id of the class, one row
    for each row of ``docs``; a document like no other is its own class.
    Classes are the connected components of pairs with ``similarity`` or more,
    counted in five-word shingles in order. Case, punctuation and white space
    don't count. Null and empty texts are copies of nothing. Rows with null ids
    are left out; other columns are ignored.

    In each bucket of equal sketch values all texts are compared with one of
    them, so very large groups cost no more than their number. Further
    ``rounds`` compare the classes that still meet in a bucket with another.
    Where classes meet even then, those with a rare shingle in common are compared
    with one of them, and the texts of classes still apart with all those of others
    that their rarest shingles allow to be similar enough.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    signatures = written(_signatures(texts), "signatures")
    # Texts of equal words have equal sketches.
    firsts = written(signatures.groupBy("copy").agg(F.min("id").alias("first"), F.first("sketch").alias("sketch")), "copies")
    bands = written(firsts.select(F.col("first").alias("id"), F.posexplode("sketch").alias("band", "value")), "bands")

    roots = involved = None
    for _ in range(rounds):
        pairs = written(_candidates(bands, roots), "pairs")
        if involved is None:
            # The first pairs name every text that later ones can. So many ids outgrow a broadcast, whatever Spark expects of them.
            ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            involved = written(texts.join(ids.hint("merge"), "id", "left_semi"), "compared-texts")
        new = written(_verified(pairs, involved, similarity), "links")
        if roots is not None and new.isEmpty():
            break
        roots = connected_components(new) if roots is None else joined_components(roots, new)

    members = _with_roots(bands, roots)
    # Two texts alone in a bucket have been compared.
    apart = written(_where_classes_meet(written(members, "members"), ["band", "value"], more_than=2).select("id", "root").distinct(), "apart")
    if not apart.isEmpty():
        places = _rare_shingles(involved.join(apart.hint("merge"), "id"), similarity)
        # Many near copies share their rarest shingles too. Compared with one of them first, most become one class, which needs no pairs.
        pairs = written(_first_candidates(places), "pairs")
        new = written(_verified(pairs, involved, similarity), "links")
        if not new.isEmpty():
            roots = joined_components(roots, new)
            places = written(_where_classes_meet(written(_with_roots(places.drop("root"), roots), "places"), ["shingle"]), "shared-shingles")
        pairs = written(_rare_candidates(places, similarity), "pairs")
        new = written(_verified(pairs, involved, similarity), "links")
        if not new.isEmpty():
            roots = joined_components(roots, new)
    return (
        signatures.select("id", "copy").join(firsts.select("copy", "first"), "copy").join(roots.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_column), F.coalesce("root", "first").alias("class_id"))
    )
