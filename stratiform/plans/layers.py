"""The layered tables: staging, bronze, silver, gold and the load log.

Each table is a folder under one root. Every append is written by one Spark
job into a new sub-folder named after the load, and appears when the job
commits, so a failed load leaves nothing behind and the rows of one load can
be read back exactly. Reading a table reads all of its loads since the latest
truncation; truncating writes a marker instead of deleting anything.

A table can also start from a read-only base snapshot elsewhere (for example
the current tables of another deployment): it then reads as the snapshot plus
its own loads, so loads can run against existing data without copying it.
Truncating or restoring a table detaches its base.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.sources.folders import key_digest, stamp, versioned, versions


def _name(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[-1]


@dataclass
class Appended:
    """What one append added: the folder of the load, its row count and rows."""

    table: str
    path: str
    rows_added: int
    rows: DataFrame


class LayerStore:
    """Typed Parquet tables under ``root``, appended to by whole loads."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict | None = None,
        base: dict[str, str] | None = None,
        new_root: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or schemas.LAYER_TABLES)
        self.base = dict(base or {})
        # Under a root known to be new, tables not yet written are empty
        # without having to write (or look for) anything.
        self._unwritten = set(self.tables) if new_root else set()
        # Progress recorded through this store object: (layer, source) -> (through, recorded).
        self._progress = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str):
        return self.tables[table]

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(table))

    def create(self, replace: bool = False, new_root: bool = False) -> "LayerStore":
        """Create every table that does not exist yet, or all of them empty with ``replace``.

        ``new_root`` skips the existence checks for a root known to be new.
        Tables with a base snapshot keep it.
        """
        for table in self.tables:
            if replace:
                self.truncate(table)
            elif table in self._unwritten:
                continue
            elif new_root or not self.exists(table):
                self._empty(table).write.mode("errorifexists").parquet(versioned(self.path(table), "load"))
        return self

    def exists(self, table: str) -> bool:
        return versions(self.spark, self.path(table), ("load", "truncated")) is not None

    def _live_loads(self, table: str) -> tuple[list[str], bool]:
        """Folders of the loads after the latest truncation, and whether one happened."""
        found = versions(self.spark, self.path(table), ("load", "truncated")) or []
        cut = max((i for i, (kind, _) in enumerate(found) if kind == "truncated"), default=-1)
        return [folder for kind, folder in found[cut + 1:] if kind == "load"], cut >= 0

    def newest_load(self, table: str) -> str | None:
        """Name of the newest load of ``table`` since its latest truncation, if any."""
        if table in self._unwritten:
            return None
        loads, _ = self._live_loads(table)
        return _name(loads[-1]) if loads else None

    def last_truncation(self, table: str) -> str | None:
        """Name of the latest truncation marker of ``table``, if any."""
        if table in self._unwritten:
            return None
        found = versions(self.spark, self.path(table), ("truncated",)) or []
        return _name(found[-1][1]) if found else None

    def newer_loads(self, table: str, read: list[str] | None) -> tuple[DataFrame, list[str]]:
        """Rows of ``table``'s loads that aren't among those named in ``read``, and the names of these loads.

        Loads count from when they are finished, so one that started early and
        ended late is still new. With ``read=None`` (nothing read yet) this is
        the whole table, base snapshot included.
        """
        loads = [] if table in self._unwritten else self._live_loads(table)[0]
        newer = [folder for folder in loads if _name(folder) not in (read or ())]
        if not newer:
            return self.scan(table) if read is None else self._empty(table), []
        rows = self.spark.read.schema(self.schema(table)).option("recursiveFileLookup", "true").parquet(*newer)
        if read is None and table in self.base:
            rows = self._snapshot(table).unionByName(rows)
        return rows, [_name(folder) for folder in newer]

    def progress(self, layer: str, source: str) -> list[str] | None:
        """What was recorded of ``layer`` reading ``source``, oldest first, or None.

        A truncation of ``layer`` resets it, since rows read before could then
        be new again.
        """
        if (layer, source) not in self._progress:
            if "progress" in self._unwritten:
                return None
            rows = self.scan("progress").where((F.col("layer") == layer) & (F.col("source") == source))
            self._progress[(layer, source)] = sorted((r["recorded"], r["through"]) for r in rows.collect())
        truncated = self.last_truncation(layer)
        since = truncated.split("-", 1)[1] if truncated else ""
        return [through for recorded, through in self._progress[(layer, source)] if recorded > since] or None

    def record_progress(self, layer: str, source: str, through: list[str]) -> None:
        """Record that ``layer`` has read the loads of ``source`` named in ``through``."""
        if not through:
            return
        self.progress(layer, source)  # so that what earlier sessions recorded is known
        known = self._progress.get((layer, source), [])
        new = [(stamp(), name) for name in through]
        self.append("progress", self.spark.createDataFrame([(layer, source, name, at) for at, name in new], schemas.PROGRESS))
        self._progress[(layer, source)] = [*known, *new]

    def _snapshot(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.base[table]).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(table).fields]
        )

    def scan(self, table: str) -> DataFrame:
        """Every row of ``table``: its base snapshot (unless truncated since) and every load after the latest truncation."""
        schema = self.schema(table)
        truncated = False
        if table in self._unwritten:
            own = self._empty(table)
        else:
            loads, truncated = self._live_loads(table)
            own = (
                self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*loads)
                if loads
                else self._empty(table)
            )
        if table not in self.base or truncated:
            return own
        return self._snapshot(table).unionByName(own)

    def read_load(self, table: str, path: str, partition: T.StructField | None = None) -> DataFrame:
        """The rows of one load; with ``partition``, also its partition column."""
        schema = self.schema(table)
        if partition is not None:
            schema = T.StructType([*schema.fields, partition])
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def append(self, table: str, rows: DataFrame, partition: str | None = None, key: str | None = None) -> Appended:
        """Append ``rows`` by column position, whatever their names, as one load.

        Values are cast to the table's types. The row count is observed while
        writing, so the rows are computed once. With ``partition``, the rows
        carry that extra last column and the load is split into one folder per
        value; readers of the table ignore the column. A load whose ``key`` an
        earlier load of the table has is a repeat, and adds nothing.
        """
        if key is not None and table not in self._unwritten:
            for _, load in versions(self.spark, self.path(table), ("load",)) or []:
                if load.endswith(f"-{key_digest(key)}"):
                    earlier = self.read_load(table, load)
                    return Appended(table, load, earlier.count(), earlier)
        target = self.schema(table)
        data_columns = rows.columns[:-1] if partition else rows.columns
        if len(data_columns) != len(target.fields):
            raise ValueError(
                f"{table} has {len(target.fields)} columns, the rows have {len(data_columns)}"
            )
        names = [*target.names, partition] if partition else target.names
        aligned = rows.toDF(*names).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields],
            *([F.col(partition)] if partition else []),
        )
        observation = Observation(f"append_{table}_{uuid.uuid4().hex[:6]}")
        observed = aligned.observe(observation, F.count(F.lit(1)).alias("rows"))
        load = versioned(self.path(table), "load", key)
        writer = observed.write.mode("errorifexists")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(load)
        self._unwritten.discard(table)
        added = int(observation.get.get("rows", 0) or 0)
        field = aligned.schema[partition] if partition else None
        return Appended(table, load, added, self.read_load(table, load, field))

    def truncate(self, table: str) -> None:
        """Empty ``table`` and keep its schema.

        A truncation marker is written after the existing loads; readers skip
        everything before it, so no data is deleted.
        """
        self.base.pop(table, None)
        self._empty(table).write.mode("errorifexists").parquet(versioned(self.path(table), "truncated"))
        self._unwritten.discard(table)

    def restore(self, table: str, rows: DataFrame) -> Appended:
        """Replace the contents of ``table`` with ``rows`` (for example a snapshot)."""
        self.truncate(table)
        return self.append(table, rows.select(*self.schema(table).names))
