"""Texts rearranged so that a model learns to fill in a missing middle.

Each text is cut in three between whole lines, sentences or words, and the
parts are written in another order, each after a marker. The cuts come from a
wavelet matrix over the classes of the text's characters: ranks of the classes
that end a unit add up to the number of units before any position, and the
position after a given number of units is found by select, or by bisection on
the ranks where several classes end a unit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

LINE_END, BLANK, STOP, OTHER = range(4)
# The classes whose characters end a unit.
UNIT_ENDS = {"line": [LINE_END], "sentence": [LINE_END, STOP], "word": [LINE_END, BLANK]}

_CLASS_BITS = 2
# Bytes of packed bits for each stored count.
_BLOCK = 512

# The class of a character by the first byte of its UTF-8 form.
_CLASSES = np.full(256, OTHER, np.uint8)
_CLASSES[[ord(c) for c in " \t"]] = BLANK
_CLASSES[[ord(c) for c in ".!?"]] = STOP
_CLASSES[ord("\n")] = LINE_END


class _Bits:
    """Bits, packed, with the number of ones before each block."""

    def __init__(self, bits: np.ndarray) -> None:
        self.packed = np.packbits(bits)
        ones = np.add.reduceat(np.bitwise_count(self.packed), np.arange(0, len(self.packed), _BLOCK), dtype=np.int64)
        self.ones = np.append(0, np.cumsum(ones))

    def _block(self, block: int) -> np.ndarray:
        return np.unpackbits(self.packed[block * _BLOCK : (block + 1) * _BLOCK])

    def rank(self, at: int) -> int:
        """Ones before position ``at``."""
        block, rest = divmod(at, 8 * _BLOCK)
        return int(self.ones[block]) + (int(np.count_nonzero(self._block(block)[:rest])) if rest else 0)

    def select(self, bit: int, k: int) -> int:
        """Position of the bit that has ``k`` equal ones before it."""
        before = self.ones if bit else np.arange(len(self.ones)) * (8 * _BLOCK) - self.ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * 8 * _BLOCK + int(np.flatnonzero(self._block(block) == bit)[k - before[block]])


class WaveletMatrix:
    """Rank and select for each class in a sequence of classes."""

    def __init__(self, classes: np.ndarray) -> None:
        self.levels: list[tuple[int, _Bits, int]] = []  # the class bit, its values, and how many are zero
        for shift in reversed(range(_CLASS_BITS)):
            bits = (classes >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bits), len(bits) - int(np.count_nonzero(bits))))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def _down(self, of: int, at: int) -> int:
        """Where ``at`` comes to lie once all levels have sorted the sequence, seen from class ``of``."""
        for shift, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = zeros + ones if of >> shift & 1 else at - ones
        return at

    def rank(self, of: int, at: int) -> int:
        """Members of class ``of`` before position ``at``."""
        return self._down(of, at) - self._down(of, 0)

    def select(self, of: int, k: int) -> int:
        """Position of the member of class ``of`` that has ``k`` others before it."""
        at = self._down(of, 0) + k
        for shift, bits, zeros in reversed(self.levels):
            at = bits.select(1, at - zeros) if of >> shift & 1 else bits.select(0, at)
        return at


class Units:
    """The units of a text: each ends after a character of a class in ``ends``, or with the text."""

    def __init__(self, text: str, ends: list[int]) -> None:
        data = np.frombuffer(text.encode(), np.uint8)
        classes = _CLASSES[data[data & 0xC0 != 0x80]]  # without the bytes that continue a character
        self.ends, self.size = ends, len(classes)
        self.matrix = WaveletMatrix(classes) if self.size else None
        self.closed = self._closed(self.size)
        self.count = self.closed + (self.size > 0 and int(classes[-1]) not in ends)

    def _closed(self, at: int) -> int:
        """Units that end before or at position ``at``."""
        return sum(self.matrix.rank(of, at) for of in self.ends) if self.matrix else 0

    def length(self, units: int) -> int:
        """Characters in the first ``units``."""
        if not units:
            return 0
        if units > self.closed:
            return self.size
        if len(self.ends) == 1:
            return self.matrix.select(self.ends[0], units - 1) + 1
        return bisect_left(range(self.size + 1), units, key=self._closed)


def _draws(seed: int, key: Column) -> list[Column]:
    """Four numbers below 2 ** 32 that follow from the seed and a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(
    docs: DataFrame, seed: int, percent: int = 100, suffix_first: int = 50, unit: str = "line",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``docs`` with each text rearranged around a middle that lies between whole units.

    Adds n (units of the text), form, prefix_chars, middle_chars and output;
    existing columns of these names are replaced. ``percent`` of the texts are
    rearranged, and ``suffix_first`` percent of those take the form ``spm``
    (suffix, prefix, middle), the others ``psm``. The rest are ``plain``, and so
    are empty texts, null ones, which count as empty, and those that hold a
    marker themselves; their output is the text, and they have no prefix_chars
    and middle_chars. Cuts follow from the seed and the row's id alone, so rows
    that share an id or have none are cut by the same numbers.
    """
    ends = UNIT_ENDS[unit]

    @F.pandas_udf("n long, first long, second long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, other in batches:
            rows = []
            for text, a, b in zip(texts, one, other, strict=True):
                units = Units(text, ends)
                first, second = sorted((a % (units.count + 1), b % (units.count + 1)))
                rows.append((units.count, units.length(first), units.length(second)))
            yield pd.DataFrame(rows, columns=["n", "first", "second"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    one, other, chosen, order = _draws(seed, F.col(id_column))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (chosen % 100 >= percent), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("__cuts.first"), F.col("__cuts.second")
    parts = {
        PREFIX: F.substring(text, F.lit(1), first),
        MIDDLE: F.substring(text, first + 1, second - first),
        SUFFIX: F.substring(text, second + 1, F.char_length(text) - second),
    }

    def joined(*markers: str) -> Column:
        return F.concat(*[piece for marker in markers for piece in (F.lit(marker), parts[marker])])

    rearranged = F.col("__form") != "plain"
    added = {
        "n": F.col("__cuts.n"),
        "form": F.col("__form"),
        "prefix_chars": F.when(rearranged, first),
        "middle_chars": F.when(rearranged, second - first),
        "output": F.when(F.col("__form") == "psm", joined(PREFIX, SUFFIX, MIDDLE))
        .when(F.col("__form") == "spm", joined(SUFFIX, PREFIX, MIDDLE)).otherwise(text),
    }
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    cut = docs.withColumn("__form", form).withColumn("__cuts", cuts(text, one, other))
    return cut.select(*kept, *[value.alias(name) for name, value in added.items()])


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` made an output of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
