"""Phrases whose words occur together far more often than apart.

Every word of a text starts a suffix: the word and the three after it, as far
as punctuation allows. Suffixes are dealt out by their leading words, each
task getting all between two borders. There a three-way quicksort looks at one
word after another: suffixes that agree with the pivot are a phrase, their
number is its count, and they are sorted on by their next word. Parts with too
few suffixes are given up at once.

Borders come from a sample of the texts. They set how much each task gets, not
what is found: only phrases that reach over a border are counted in several
tasks, and those all start the first or last suffix of a task, whose counts
are handed on however small they are. So a single word, or even a phrase, may
begin most suffixes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import ship_package, written

LONGEST = 4
UNKNOWN = "und"
# Text that is split into words at a time, and suffixes that a task sorts, at about 200 bytes of memory each.
BLOCK_BYTES, TASK_ROWS = 8_000_000, 1_000_000
# Texts that borders are drawn from, and the share of their suffixes that is looked at.
SAMPLED_TEXTS, SAMPLED_SHARE = 2_000, 0.02
# Scores are the share of the parts' occurrences that the phrase has, twice over, in millionths.
SCALE = 2_000_000

_LETTER, _BLANK, _END = range(3)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KINDS = np.full(256, _LETTER, np.uint8)
_KINDS[[ord(c) for c in " \t"]] = _BLANK
_KINDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _END


def _words(texts: pa.LargeBinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts, in lower case, and the piece of text that each is in."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kinds = _KINDS[data]
    inside = kinds == _LETTER
    new_text = np.zeros(len(data) + 1, bool)
    new_text[bounds] = True
    before = np.append(False, inside[:-1]) & ~new_text[:-1]
    after = np.append(inside[1:], False) & ~new_text[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    pieces = np.cumsum((kinds == _END) + new_text[:-1].astype(np.int64))[starts]
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    return words.dictionary_encode(), pieces


def _ranks(words: pa.DictionaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The different words in order, and each word's place among them, counted from 1."""
    order = pc.sort_indices(words.dictionary).to_numpy()
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(1, len(order) + 1)
    return words.dictionary.take(pa.array(order)), places[words.indices.to_numpy()]


def _suffixes(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """The different words of some texts in order, their different suffixes in order, and how often each occurs.

    A suffix is a row of places of words, from 1, with 0 after its end.
    """
    words, pieces = _words(texts)
    dictionary, places = _ranks(words)
    following = np.zeros((len(places), LONGEST), np.int64)
    for k in range(LONGEST):
        same = pieces[k:] == pieces[: len(pieces) - k]
        following[: len(same), k] = np.where(same, places[k:], 0)
    high, low = following[:, 0] << 32 | following[:, 1], following[:, 2] << 32 | following[:, 3]
    order = np.lexsort([low, high])
    new = np.ones(len(order), bool)
    new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    first = np.flatnonzero(new)
    return dictionary, following[order[first]], np.diff(np.append(first, len(order)))


def _spelled(dictionary: pa.LargeBinaryArray, suffixes: np.ndarray) -> pa.LargeBinaryArray:
    """Suffixes as text: a blank before each word, a line end after the last."""
    empty, blank, end = (pa.scalar(x, pa.large_binary()) for x in (b"", b" ", b"\n"))
    words = pa.concat_arrays([pa.array([b""], pa.large_binary()), pc.binary_join_element_wise(blank, dictionary, empty)])
    return pc.binary_join_element_wise(*[words.take(pa.array(suffixes[:, k])) for k in range(LONGEST)], end, empty)


def _border_places(borders: list[list[bytes]], dictionary: pa.LargeBinaryArray, suffixes: np.ndarray) -> np.ndarray:
    """For each border, words in order, how many of the suffixes come before it."""
    words = dictionary.to_pylist()
    high, low = (suffixes[:, k] << 33 | suffixes[:, k + 1] << 1 for k in (0, 2))
    places = []
    for border in borders:
        coded = [0] * LONGEST
        for k, word in enumerate(border):
            at = bisect_left(words, word)
            known = at < len(words) and words[at] == word
            coded[k] = 2 * at + 1 + known  # words that aren't here lie between those that are
            if not known:
                break
        first = coded[0] << 32 | coded[1]
        start, end = np.searchsorted(high, first), np.searchsorted(high, first, side="right")
        places.append(int(start + np.searchsorted(low[start:end], coded[2] << 32 | coded[3])))
    return np.array(places, np.int64)


def _blocks(texts: pa.LargeBinaryArray) -> Iterator[pa.LargeBinaryArray]:
    """The texts in blocks of about BLOCK_BYTES; longer ones are cut where a piece ends."""
    at = 0
    while at < len(texts):
        sizes = np.cumsum(pc.binary_length(texts[at:]).to_numpy())
        taken = int(np.searchsorted(sizes, BLOCK_BYTES, side="right"))
        if taken:
            yield texts[at : at + taken]
        else:
            text = texts[at].as_py()
            ends = np.flatnonzero(_KINDS[np.frombuffer(text, np.uint8)] == _END)
            start = 0
            while start < len(text):
                later = ends[np.searchsorted(ends, start + BLOCK_BYTES) :]
                end = int(later[0]) + 1 if len(later) else len(text)
                yield pa.array([text[start:end]], pa.large_binary())
                start = end
        at += max(1, taken)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.LargeBinaryArray]]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in _blocks(table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks().cast(pa.large_binary())):
                yield lang, texts


def _borders(texts: DataFrame) -> list[tuple[str, list[bytes]]]:
    """Borders, each a language and words, between which about TASK_ROWS suffixes lie."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        for lang, block in _by_language(batches):
            dictionary, suffixes, _ = _suffixes(block)
            drawn = _spelled(dictionary, suffixes[random.random(len(suffixes)) < SAMPLED_SHARE])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(drawn), pa.string()), drawn.cast(pa.binary())], ["lang", "suffix"])

    part = min(1.0, SAMPLED_TEXTS / max(1, texts.count()))
    found = texts.sample(part, seed=0).mapInArrow(draw, "lang string, suffix binary").toArrow().to_pydict()
    sample = sorted((lang.encode(), suffix[1:-1].split(b" ")) for lang, suffix in zip(found["lang"], found["suffix"], strict=True))
    tasks = int(len(sample) / (SAMPLED_SHARE * part * TASK_ROWS)) + 1
    return [(lang.decode(), words) for lang, words in (sample[len(sample) * i // tasks] for i in range(1, tasks))]


_DEALT = pa.schema([
    ("range", pa.int32()), ("lang", pa.string()), ("rows", pa.int64()), ("size", pa.int64()), ("words", pa.binary()), ("suffixes", pa.binary()), ("counts", pa.binary()),
])


def _lines(words: pa.LargeBinaryArray) -> bytes:
    return b"".join(pc.binary_join_element_wise(words, pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary())).to_pylist())


def _renumbered(places: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The places other than 0 that occur, of ``words`` possible ones, and all places as numbers among them, from 1."""
    if places.size < words // 8:
        used = np.unique(places)
        used = used[used > 0]
        return used, np.where(places > 0, np.searchsorted(used, places) + 1, 0).astype(np.int32)
    seen = np.zeros(words + 1, bool)
    seen[places.ravel()] = True
    seen[0] = False
    return np.flatnonzero(seen), np.cumsum(seen, dtype=np.int32)[places]


def _deal(batches: Iterator[pa.RecordBatch], borders: list[tuple[str, list[bytes]]]) -> Iterator[pa.RecordBatch]:
    """All suffixes as a row for each block of texts and each range that it has some in.

    The row has its words, and for each word of each suffix its number among them, from 1.
    """
    for lang, texts in _by_language(batches):
        dictionary, suffixes, counts = _suffixes(texts)
        if not len(suffixes):
            continue
        before = sum(other.encode() < lang.encode() for other, _ in borders)
        cuts = [0, *_border_places([words for other, words in borders if other == lang], dictionary, suffixes).tolist(), len(suffixes)]
        rows = []
        for i, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if start < end:
                used, numbers = _renumbered(np.ascontiguousarray(suffixes[start:end].T), len(dictionary))  # by column, which compresses best
                words = _lines(dictionary.take(pa.array(used - 1)))
                rows.append({
                    "range": before + i, "lang": lang, "rows": end - start, "size": len(words), "words": pa.compress(words, "zstd", asbytes=True),
                    "suffixes": pa.compress(numbers, "zstd", asbytes=True), "counts": pa.compress(counts[start:end].astype(np.int64), "zstd", asbytes=True),
                })
        yield pa.RecordBatch.from_pylist(rows, _DEALT)


def frequent_prefixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Every prefix with a count of ``least`` or more: a row that has it, its length and its count.

    ``rows`` hold positive numbers, and 0 after their end. This is a multikey
    quicksort of pointers to the rows that gives up parts with smaller counts.
    """
    waiting = [(np.arange(len(rows)), 0, int(counts.sum()))]
    while waiting:
        part, depth, total = waiting.pop()
        keys = rows[part, depth]
        pivot = keys[len(keys) // 2]
        equal, less = part[keys == pivot], part[keys < pivot]
        count, before = int(counts[equal].sum()), int(counts[less].sum())
        if before >= least:
            waiting.append((less, depth, before))
        if total - count - before >= least:
            waiting.append((part[keys > pivot], depth, total - count - before))
        if pivot and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < rows.shape[1]:
                waiting.append((equal, depth + 1, count))


def _at_ends(rows: np.ndarray) -> list[int]:
    """The first and the last row in order."""
    ends = []
    for pick in (np.min, np.max):
        left = np.arange(len(rows))
        for column in rows.T:
            left = left[column[left] == pick(column[left])]
        ends.append(int(left[0]))
    return ends


def _sort_range(dealt: pa.Table, least: int) -> pa.Table:
    """The counts of all frequent phrases in one range, and of those at its ends."""
    parts = dealt.to_pylist()
    lines = b"".join(pa.decompress(part["words"], part["size"], "zstd", asbytes=True) for part in parts)
    dictionary, places = _ranks(_words(pa.array([lines], pa.large_binary()))[0])
    langs = sorted({part["lang"] for part in parts}, key=str.encode)
    blocks, taken = [], 0
    for part in parts:
        numbers = np.frombuffer(pa.decompress(part["suffixes"], 4 * LONGEST * part["rows"], "zstd"), np.int32)
        words = np.append(0, places[taken : taken + numbers.max()])
        taken += numbers.max()
        blocks.append(np.column_stack([np.full(part["rows"], langs.index(part["lang"]) + 1), words[numbers].reshape(LONGEST, -1).T]).astype(np.int32))
    rows = np.concatenate(blocks)
    counts = np.concatenate([np.frombuffer(pa.decompress(part["counts"], 8 * part["rows"], "zstd"), np.int64) for part in parts])

    found = {tuple(rows[row, :length].tolist()): count for row, length, count in frequent_prefixes(rows, counts, least)}
    for row in _at_ends(rows):
        same = np.ones(len(rows), bool)
        for length in range(1, 1 + np.count_nonzero(rows[row])):
            same &= rows[:, length - 1] == rows[row, length - 1]
            found[tuple(rows[row, :length].tolist())] = int(counts[same].sum())
    spelled = dictionary.to_pylist()
    return pa.table({
        "lang": pa.array([langs[phrase[0] - 1] for phrase in found], pa.string()),
        "phrase": pa.array([b" ".join(spelled[n - 1] for n in phrase[1:]).decode() for phrase in found], pa.string()),
        "words": pa.array([len(phrase) - 1 for phrase in found], pa.int32()),
        "n": pa.array(list(found.values()), pa.int64()),
    })


def phrase_counts(docs: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """How often each phrase of up to four words occurs in each language, if ``least`` times or more.

    Returns lang, phrase, words (its number of words) and n. The empty phrase
    has the number of all words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    borders = _borders(texts)
    dealt = texts.mapInArrow(lambda batches: _deal(batches, borders), "range int, lang string, rows long, size long, words binary, suffixes binary, counts binary")
    counted = dealt.groupBy("range").applyInArrow(lambda table: _sort_range(table, least), "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _exact(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def _part(phrase: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def find_collocations(
    docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts of its weakest cut), n (all words of the language) and score, which is
    2 * a / (l + r) in millionths, rounded down. Phrases don't reach over
    punctuation or line ends; ASCII letters count as lower case. Phrases with
    fewer than ``least`` occurrences are left out, and so are those that have
    ``covered`` percent of them, or more, inside one longer phrase. Equal scores
    are ranked by occurrences, then by phrase. Rows without a language are one
    language, ``und``; null and empty texts have no words. Other columns are
    ignored, and repeated rows count each time.
    """
    counts = written(phrase_counts(docs, least, text_column, lang_column), "phrase-counts")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    parts = counts.filter("words > 0").select("lang", "phrase", "n")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("first"), _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("rest")
    )
    weighed = (
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (cast(l as decimal(20,0)) + r)"))
    )
    weakest = weighed.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = phrases.filter("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: _part(F.col("phrase"), start, length)),
    )))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * covered)
    )

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase")))
    totals = counts.filter("words = 0").select("lang", "n")
    return (
        kept.withColumn("rank", rank).filter(F.col("rank") <= most).join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
    )
