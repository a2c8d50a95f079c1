"""Incremental filters: which rows of a source are new to a target.

SQL ``key NOT IN (SELECT key FROM target)`` is null-aware:

* an empty target keeps every source row, even one with a NULL key;
* a non-empty target drops source rows with a NULL key;
* a target that holds a NULL key keeps nothing.

Spark plans a literal ``NOT IN`` as a null-aware broadcast anti join, which
needs every target key in memory on every executor. Instead, ``not_in`` runs a
plain ``left_anti`` join (sort-merge or shuffled hash, chosen by Catalyst and
turned into a broadcast by adaptive execution only when the target proves
small at run time) and applies the null rules with two counts over the
target, carried as a single broadcast row.

A small load into a large target goes the other way round: the load's few keys
are broadcast to the target, which is read where it lies, and only the keys
found there come back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "__source_key"
_TARGET_KEY = "__target_key"
_SALT = "__salt"
_ROWS = "__target_rows"
_KEYS = "__target_keys"

# A load of so many rows has its keys broadcast to a target of ten times as many rows or more.
FEW_ROWS = 1_000_000


def _target_keys(target: DataFrame, target_key) -> DataFrame:
    key = F.col(target_key) if isinstance(target_key, str) else target_key
    return target.select(key.alias(_TARGET_KEY))


def not_in(
    source: DataFrame,
    source_key: Column,
    target: DataFrame,
    target_key="id",
    null_aware: bool = True,
) -> DataFrame:
    """Rows of ``source`` whose ``source_key`` is not in ``target``'s key column.

    Every source row is kept or dropped on its own: repeated rows and repeated
    keys all survive. With ``null_aware=False`` this is a plain anti join.
    """
    keys = _target_keys(target, target_key)
    keyed = _spread(source, source_key)
    if _is_few(source, target):
        kept = keyed.join(F.broadcast(_found(keyed, keys)), _KEY, "left_anti")
    else:
        kept = keyed.join(_unsalted(keys), [_KEY, _SALT], "left_anti")
    if null_aware:
        # One row whatever the target size, so the broadcast is bounded.
        stats = keys.agg(
            F.count(F.lit(1)).alias(_ROWS), F.count(F.col(_TARGET_KEY)).alias(_KEYS)
        )
        kept = kept.crossJoin(F.broadcast(stats)).where(
            (F.col(_ROWS) == 0)
            | ((F.col(_ROWS) == F.col(_KEYS)) & F.col(_KEY).isNotNull())
        )
    return kept.select(source.columns)


def present_in(source: DataFrame, source_key: Column, target: DataFrame, target_key="id") -> DataFrame:
    """Rows of ``source`` whose non-null key equals some non-null target key."""
    keys = _unsalted(_target_keys(target, target_key))
    return _spread(source, source_key).join(keys, [_KEY, _SALT], "left_semi").select(source.columns)


def _is_few(source: DataFrame, target: DataFrame) -> bool:
    """Whether ``source`` is small, and much smaller than ``target``; tables are counted by their files' footers."""
    rows = source.count()
    return rows <= FEW_ROWS and target.count() >= 10 * rows


def _found(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The different keys of a small source that the target has. No row of the target is moved."""
    wanted = keyed.where(F.col(_KEY).isNotNull()).select(_KEY).distinct()
    return keys.join(F.broadcast(wanted), F.col(_TARGET_KEY) == F.col(_KEY), "left_semi").select(F.col(_TARGET_KEY).alias(_KEY)).distinct()


def _spread(source: DataFrame, source_key: Column) -> DataFrame:
    """``source`` with its key; rows without one, which match nothing, are dealt out evenly by a salt."""
    salt = F.when(F.col(_KEY).isNull(), F.xxhash64(*source.columns)).otherwise(F.lit(0)).cast("long")
    return source.withColumn(_KEY, source_key).withColumn(_SALT, salt)


def _unsalted(keys: DataFrame) -> DataFrame:
    """Target keys as they are, repeats included.

    Removing repeats first would fix how the join is partitioned, and adaptive
    execution could no longer split a key that very many source rows share.
    """
    known = keys.where(F.col(_TARGET_KEY).isNotNull())
    return known.select(F.col(_TARGET_KEY).alias(_KEY), F.lit(0).cast("long").alias(_SALT))
