"""Secrets in texts: known forms by pattern, and other random strings by character Markov models.

One model holds how often each character follows another in random strings,
the other how often in ordinary words and identifiers. A string is random if
its log-likelihood ratio, averaged over its characters, is high enough. Both
models are learnt from labelled strings. Everything is built-in column
functions; the texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The kinds of secrets in the order of their spans, and the strings that can be one.
# Of an assignment the value counts, which is its only group.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
    "random": r"[A-Za-z0-9+/_=-]+",
}
LEAST_CHARS = {"assign": 12, "access": 18, "hex": 16, "random": 20}
# How much likelier each character of a random string must be as such, on average, as a logarithm.
LEAST_RATIO = 1.4
# Characters beyond ASCII aren't in the strings that are scored.
_CODES = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Each number of an array plus all before it, by adding ever larger blocks: n log n steps."""

    def add(array: Column) -> Column:
        shifts = F.filter(F.array(*[F.lit(2**k) for k in range(31)]), lambda shift: shift < F.size(array))
        return F.aggregate(shifts, array, lambda totals, shift: F.transform(
            totals, lambda x, i: x + F.when(i >= shift, F.get(totals, i - shift)).otherwise(F.lit(0))
        ))

    return _let(numbers, add)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that don't overlap: an array of start, end (in characters, exclusive) and match."""

    def placed(found: Column) -> Column:
        # The text between matches, before each of them and after the last.
        between = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
        lengths = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda match, gap: gap + F.char_length(match))
        return F.zip_with(found, running_totals(lengths), lambda match, end: F.struct(
            (end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("match")
        ))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)))


def _value(kind: str, match: Column) -> Column:
    return F.regexp_extract(match, PATTERNS[kind], 1) if kind == "assign" else match


def _spans(text: Column, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """The matches of a kind that are long enough, and that ``keep`` is true of."""
    # Matches of these kinds are whole runs, so short ones needn't be found first and dropped then.
    pattern = PATTERNS[kind]
    if kind in ("hex", "random"):
        pattern = pattern.removesuffix("+") + f"{{{LEAST_CHARS[kind]},}}"

    def passes(span: Column) -> Column:
        long_enough = F.char_length(_value(kind, span["match"])) >= LEAST_CHARS[kind]
        return long_enough & keep(span["match"]) if keep else long_enough

    return F.coalesce(F.filter(matches(text, pattern), passes), F.array())


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.ascii(c))


def learn_strings(samples: DataFrame) -> list[float]:
    """For each pair of ASCII characters how much more likely the second follows the first in random strings, as a logarithm.

    ``samples`` has the columns string and random, which labels it. Place
    128 * first + second holds a pair; a string's first character follows
    character 0. Pairs that neither label has count 0, and so does every pair
    if one label has no strings. Null strings are ignored. Only the counts of
    pairs, whose number is bounded, reach the driver.
    """
    codes = F.filter(_codes(F.col("string")), lambda c: (c > 0) & (c < _CODES))
    pairs = _let(codes, lambda all_: F.zip_with(F.concat(F.array(F.lit(0)), all_), all_, lambda a, b: a * _CODES + F.coalesce(b, F.lit(0))))
    counts = samples.filter("string != ''").select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    seen = {label: {row["pair"]: row["count"] for row in counts if row["random"] == label} for label in (True, False)}
    scores = [0.0] * _CODES**2
    if not (seen[True] and seen[False]):
        return scores
    followers = {pair % _CODES for found in seen.values() for pair in found}
    for first in range(_CODES):
        row = range(first * _CODES, (first + 1) * _CODES)
        totals = {label: sum(found.get(pair, 0) for pair in row) + len(followers) for label, found in seen.items()}
        for pair in row:
            if pair % _CODES in followers:
                random, ordinary = ((seen[label].get(pair, 0) + 1) / totals[label] for label in (True, False))
                scores[pair] = math.log(random / ordinary)
    return scores


def log_ratio(string: Column, scores: list[float]) -> Column:
    """How much likelier an ASCII string is under the model of random strings: the logarithm, averaged over its characters."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in scores)), " ").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(
        _codes(string), start,
        lambda so_far, code: F.struct(code.alias("last"), (so_far["total"] + F.coalesce(F.get(table, so_far["last"] * _CODES + code), F.lit(0.0))).alias("total")),
        lambda so_far: so_far["total"] / F.char_length(string),
    )


def random_strings(spark: SparkSession, count: int) -> DataFrame:
    """``count`` random strings in the alphabets that keys are written in, labelled as such; the same ones each time."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    letters = F.regexp_replace(base64, "[+/=]", "")
    spellings = [digest, base64, letters, F.lower(letters), F.upper(letters), F.translate(base64, "+/=", "-_")]
    return spark.range(count).select(F.get(F.array(*spellings), F.col("id") % len(spellings)).alias("string"), F.lit(True).alias("random"))


def ordinary_strings(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """The words of texts, identifiers made of them and rulers, labelled as not random.

    Strings that a pattern takes for a secret are left out. Neighbouring words
    are joined in the spellings that identifiers have. Rulers are lines of one
    repeated sign.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    for kind in ("assign", "access"):
        text = F.regexp_replace(text, PATTERNS[kind], " ")
    text = F.regexp_replace(text, f"[0-9a-f]{{{LEAST_CHARS['hex']},}}", " ")
    words = F.regexp_extract_all(text, F.lit(PATTERNS["random"]), F.lit(0))

    def identifier(word: Column, following: Column, i: Column) -> Column:
        following = F.coalesce(following, F.lit("id"))
        return (
            F.when(i % 4 == 0, F.concat(F.lower(word), F.initcap(following))).when(i % 4 == 1, F.concat_ws("_", word, following))
            .when(i % 4 == 2, F.upper(F.concat_ws("_", word, following))).otherwise(F.concat_ws("/", word, following))
        )

    both = _let(words, lambda all_: F.concat(all_, F.transform(all_, lambda word, i: identifier(word, F.get(all_, i + 1), i))))
    rulers = F.array(*[F.lit(40 * sign) for sign in "+/=_-"])
    return texts.select(F.explode(F.concat(both, rulers)).alias("string"), F.lit(False).alias("random"))


def find_secrets(docs: DataFrame, scores: list[float], text_column: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with the secrets in each text, ordered by start and kind.

    Adds secrets, an array of start, kind_number (the kind's place in
    PATTERNS), end, kind and match; an existing column of the name is replaced.
    Positions count characters, and ends are exclusive. ``scores`` come from
    ``learn_strings``. Matches of one kind don't overlap, but several kinds may
    find the same string. Null and empty texts hold no secrets.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    tests = {"random": lambda match: log_ratio(match, scores) >= least_ratio}

    def found(number: int, kind: str) -> Column:
        return F.transform(_spans(text, kind, tests.get(kind)), lambda span: F.struct(
            span["start"].alias("start"), F.lit(number).alias("kind_number"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), span["match"].alias("match"),
        ))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"]
    return docs.select(*kept, F.array_sort(F.concat(*[found(*numbered) for numbered in enumerate(PATTERNS)])).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
