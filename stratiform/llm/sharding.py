"""Shard placement through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming the first slot of its order that
is still free, until the table is full. A row's key hashes to a slot, and the
slot names the shard. Shards get equal shares of the slots, give or take one,
and adding or removing a shard moves few keys besides its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of its shard; ``table_size`` must be prime and no less than the shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError("table_size must be a prime no smaller than the number of shards")
    wishes, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wishes.append(int.from_bytes(digest[:8], "big") % table_size)
        steps.append(int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1)
    owner = [-1] * table_size
    free = table_size
    while free:
        for shard, step in enumerate(steps):
            slot = wishes[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % table_size
            owner[slot] = shard
            wishes[shard] = (slot + step) % table_size
            free -= 1
            if not free:
                break
    return owner


def slot_of(key: Column, table_size: int = TABLE_SIZE) -> Column:
    """The slot a key hashes to; equal keys of different types (7 and '7') share it."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(table_size)).cast("int")


def assign_shards(
    df: DataFrame, key: str, shards: Sequence[str], table_size: int = TABLE_SIZE, column: str = "shard"
) -> DataFrame:
    """``df`` with the name of each row's shard in ``column``.

    Rows stay where they are: the lookup table, whose size doesn't depend on
    the data, is broadcast. Rows with equal keys, repeated rows included, share
    a shard, and so do all rows whose key is null. An existing column of the
    name ``column`` is replaced; other columns pass unchanged.
    """
    owners = ",".join(map(str, fill_table(shards, table_size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("__slot", "__owner"))
    table = table.select("__slot", F.element_at(names, F.col("__owner").cast("int") + 1).alias("__shard"))
    kept = [c for c in df.columns if c.lower() != column.lower()]
    placed = df.withColumn("__slot", slot_of(F.col(key), table_size)).join(F.broadcast(table), "__slot")
    return placed.select(*[F.col(f"`{c}`") for c in kept], F.col("__shard").alias(column))
