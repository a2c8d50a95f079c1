"""Greedy word-piece lengths of texts in linear time, without building the pieces.

The vocabulary becomes a trie. Where no edge matches the next byte, a failure
link leads to the state that greedy longest-match splitting would be in after
giving off the pieces that are settled by then, and the link carries how many
those are. Reading a word thus takes one pass, whatever its pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.vocabulary import SPLIT_PATTERN, piece_ids, read_vocabulary
from stratiform.session import ship_package

# Words whose lengths a task remembers.
REMEMBERED_WORDS = 200_000


class PieceCounter:
    """Counts the pieces that greedy longest-match splitting gives a word; a word it can't split counts as 1."""

    def __init__(self, pieces: Iterable[bytes]):
        self.edges: dict[int, int] = {}  # state * 256 + byte -> state
        ends, children = {0: False}, {0: []}
        for piece in pieces:
            state = 0
            for byte in piece:
                following = self.edges.get(state * 256 + byte)
                if following is None:
                    following = len(ends)
                    self.edges[state * 256 + byte] = following
                    ends[following], children[following] = False, []
                    children[state].append((byte, following))
                state = following
            ends[state] = state != 0
        self.failure = [-1] * len(ends)
        self.popped = [0] * len(ends)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for byte, child in children[state]:
                queue.append(child)
                if ends[child]:
                    self.failure[child], self.popped[child] = 0, 1
                    continue
                back, count = self.failure[state], self.popped[state]
                while back >= 0 and back * 256 + byte not in self.edges:
                    back, count = self.failure[back], count + self.popped[back]
                if back >= 0:
                    self.failure[child], self.popped[child] = self.edges[back * 256 + byte], count

    def count(self, word: bytes) -> int:
        edges, failure, popped = self.edges, self.failure, self.popped
        state = count = 0
        for byte in word:
            while (following := edges.get(state * 256 + byte)) is None:
                if failure[state] < 0:
                    return 1
                count, state = count + popped[state], failure[state]
            state = following
        while state:
            if failure[state] < 0:
                return 1
            count, state = count + popped[state], failure[state]
        return count


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> PieceCounter:
    return PieceCounter(piece_ids(vocabulary))


def count_tokens(df: DataFrame, text_column: str = "text", vocabulary: str | None = None, column: str = "n_tokens") -> DataFrame:
    """``df`` with the word-piece length of each whole text in ``column``.

    ``vocabulary`` is the path of a rank file (see ``vocabulary``). Null and
    empty texts have length 0. Rows, repeated ones included, stay as they are;
    an existing column of the name ``column`` is replaced.
    """
    ship_package(df.sparkSession)
    ranks = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, words, known = _counter(ranks.value), regex.compile(SPLIT_PATTERN), {}

        def length(text: str | None) -> int:
            total = 0
            for word in words.findall(text or ""):
                count = known.get(word)
                if count is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    count = known[word] = counter.count(word.encode())
                total += count
            return total

        for texts in batches:
            yield texts.map(length, na_action=None).astype("int64")

    return df.withColumn(column, lengths(F.col(text_column)))
