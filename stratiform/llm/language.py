"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
which a forward pass over its bytes computes; a text's is the product over its
words. The piece probabilities are learnt by expectation maximisation over the
same sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.vocabulary import piece_ids, read_vocabulary
from stratiform.session import ship_package

UNDETERMINED = "und"
# Longer words teach nothing, but are scored like all others.
LEARNT_BYTES = 100
# Bytes of words that are scored side by side, shorter ones counting as long as the longest.
SIDE_BY_SIDE = 1_000_000
# Words whose probabilities a task remembers, and texts' characters that it splits at a time.
REMEMBERED_WORDS, BLOCK_CHARS = 400_000, 2_000_000
# Characters like \u00bd and \u2167, which are numbers, match too.
_RUNS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    runs = _RUNS.findall(text.lower()) if text else []
    if all(map(str.isalpha, runs)):
        return runs
    return [word for run in runs for word in "".join(c if c.isalpha() else " " for c in run).split()]


class PieceModel:
    """Piece probabilities by language; ``weights`` has a row for each of the sorted ``pieces``, a column for each language.

    The pieces form a trie. ``links`` are its links as sorted numbers, 256 times
    the upper node plus the byte; ``nodes`` are their lower nodes, and ``ends``
    the piece that ends at each node, or -1.
    """

    def __init__(self, languages: list[str], vocabulary: bytes):
        self.languages = languages
        self.pieces = sorted(piece_ids(vocabulary))
        self.weights = np.full((len(self.pieces), len(languages)), 1 / max(1, len(self.pieces)))
        trie: dict[int, int] = {}
        ends = {}
        for number, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = trie.setdefault(256 * node + byte, len(trie) + 1)
            ends[node] = number
        self.links = np.array(sorted(trie), np.int64)
        self.nodes = np.array([trie[link] for link in self.links.tolist()], np.int64)
        self.ends = np.array([ends.get(node, -1) for node in range(len(trie) + 1)], np.int64)
        self.longest = max(map(len, self.pieces), default=0)

    @staticmethod
    def _groups(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of like lengths, each after a blank: their places in ``words``, a matrix of their bytes, and their sizes."""
        coded = [b" " + word.encode() for word in words]
        order = sorted(range(len(coded)), key=lambda i: len(coded[i]))
        start = 0
        while start < len(order):
            end, least = start + 1, len(coded[order[start]])
            while end < len(order) and len(coded[order[end]]) <= least + 8 and (end + 1 - start) * len(coded[order[end]]) <= SIDE_BY_SIDE:
                end += 1
            group = [coded[i] for i in order[start:end]]
            width = len(group[-1])
            matrix = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in group), np.uint8).reshape(-1, width)
            yield np.array(order[start:end]), matrix, np.array([len(word) for word in group])
            start = end

    def _found(self, matrix: np.ndarray, sizes: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(end, rows, pieces) of every piece that the words have at ``start``."""
        if not len(self.links):
            return
        rows = np.flatnonzero(sizes > start)
        node, end = np.zeros(len(rows), np.int64), start
        while len(rows):
            link = 256 * node + matrix[rows, end]
            at = np.minimum(np.searchsorted(self.links, link), len(self.links) - 1)
            known = self.links[at] == link
            rows, node, end = rows[known], self.nodes[at[known]], end + 1
            pieces = self.ends[node]
            yield end, rows[pieces >= 0], pieces[pieces >= 0]
            longer = sizes[rows] > end
            rows, node = rows[longer], node[longer]

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """A row for each word, a column for each language."""
        out = np.zeros((len(words), len(self.languages)))
        for places, matrix, sizes in self._groups(words):
            forward = np.zeros((matrix.shape[1] + 1, len(matrix), len(self.languages)))
            forward[0] = 1
            scale = np.zeros(forward.shape[1:])
            for start in range(matrix.shape[1]):
                if start % 16 == 15:  # long words would soon be too improbable for a number
                    ahead = forward[start : start + self.longest]
                    top = ahead.max(axis=0)
                    top[top == 0] = 1
                    scale += np.where(sizes[:, None] >= start, np.log(top), 0)
                    ahead /= np.where(sizes[:, None] >= start, top, 1)
                for end, rows, pieces in self._found(matrix, sizes, start):
                    forward[end, rows] += forward[start, rows] * self.weights[pieces]
            out[places] = scale + np.log(np.maximum(forward[sizes, np.arange(len(matrix))], 1e-300))
        return out

    def learn(self, counts: dict[str, tuple[list[str], np.ndarray]], rounds: int, smoothing: float) -> None:
        """``counts``: words and how often each occurs, by language."""
        for column, language in enumerate(self.languages):
            words, often = counts[language]
            groups = []
            for places, matrix, sizes in self._groups(words):
                if matrix.shape[1] <= LEARNT_BYTES:
                    edges = [(start, *found) for start in range(matrix.shape[1]) for found in self._found(matrix, sizes, start)]
                    groups.append((often[places], sizes, edges))
            for _ in range(rounds):
                expected = np.full(len(self.pieces), smoothing)
                for group in groups:
                    expected += self._expected(*group, self.weights[:, column])
                self.weights[:, column] = expected / expected.sum()

    @staticmethod
    def _expected(often: np.ndarray, sizes: np.ndarray, edges: list[tuple], weight: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations of some words; ``edges`` are the pieces that they have."""
        forward, backward = np.zeros((2, sizes.max() + 1, len(sizes)))
        forward[0], backward[sizes, np.arange(len(sizes))] = 1, 1
        for start, end, rows, pieces in edges:
            forward[end, rows] += forward[start, rows] * weight[pieces]
        for start, end, rows, pieces in reversed(edges):
            backward[start, rows] += backward[end, rows] * weight[pieces]
        scale = often / np.maximum(backward[0], 1e-300)
        shares = [forward[start, rows] * weight[pieces] * backward[end, rows] * scale[rows] for start, end, rows, pieces in edges]
        return np.bincount(np.concatenate([np.zeros(0, np.int64), *(pieces for *_, pieces in edges)]), np.concatenate([np.zeros(0), *shares]), len(weight))


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    vocabulary: str | None = None,
    texts_per_language: int = 1_000,
    rounds: int = 3,
    smoothing: float = 0.01,
) -> PieceModel:
    """Piece probabilities of each value of ``lang_column``, nulls aside.

    Learns from about ``texts_per_language`` whole texts of each language,
    drawn by a hash of their ids: enough for stable probabilities, and a bound
    on what Spark's driver gathers. Texts without letters teach nothing.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.filter(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(lang_column).cast("string")).count().collect()}
    vocabulary_bytes = read_vocabulary(vocabulary, "byte_bpe_multi_50k.tiktoken")
    if not sizes:
        return PieceModel([], vocabulary_bytes)
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(id_column)), F.lit(1_000_000)) / 1_000_000
    language = F.col(lang_column).cast("string")
    sample = rows.select(language.alias("lang"), F.col(text_column).alias("text"), F.element_at(part, language).alias("part"), draw.alias("draw"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch.assign(word=batch["text"].map(words_of))[["lang", "word"]].explode("word").dropna()
            yield words.groupby(["lang", "word"]).size().reset_index(name="n")

    counted = (
        sample.filter("draw < part").select("lang", "text").mapInPandas(count_words, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    )
    counts = {lang: (g["word"].tolist(), g["n"].to_numpy(float)) for lang, g in counted.sort_values(["lang", "word"]).groupby("lang")}
    model = PieceModel(sorted(counts), vocabulary_bytes)
    model.learn(counts, rounds, smoothing)
    return model


def identify_languages(df: DataFrame, model: PieceModel, text_column: str = "text", columns: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``df`` with the most probable language of each whole text and its probability among those learnt.

    Only the text counts. Null texts and texts without a letter are ``und``
    with score 0, as is every text if nothing was learnt. Ties go to the
    language that sorts first. Rows stay as they are; existing columns of the
    names in ``columns`` are replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known, table = shared.value, {}, np.zeros((0, len(shared.value.languages)))

        def block(texts: list[list[str]]) -> list[tuple[str, float]]:
            nonlocal table
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                table = table[:0]
            new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in known]
            for at in range(0, len(new), 50_000):
                table = np.concatenate([table, model.log_probabilities(new[at : at + 50_000])])
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            out = []
            for words in texts:
                if not words or not model.languages:
                    out.append((UNDETERMINED, 0.0))
                    continue
                total = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                top = int(total.argmax())
                out.append((model.languages[top], float(1 / np.exp(total - total[top]).sum())))
            return out

        for texts in batches:
            out, waiting, chars = [], [], 0
            for text in texts:
                waiting.append(words_of(text))
                chars += len(text or "")
                if chars >= BLOCK_CHARS:
                    out += block(waiting)
                    waiting, chars = [], 0
            yield pd.DataFrame(out + block(waiting), columns=["lang", "score"])

    label, score = columns
    # Declared so, Spark doesn't work it out anew for a filter on its result.
    best = best.asNondeterministic()
    return df.withColumn("__best", best(F.col(text_column))).withColumns({label: F.col("__best.lang"), score: F.col("__best.score")}).drop("__best")
