"""Versioned sub-folders: how the library replaces data without deleting any.

Loads, truncations, exports and plain copies are each written once into a new
sub-folder named ``<kind>-<time>-<random>``; readers take the sub-folders
they need by name. Nothing the caller pointed at is ever removed.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import SparkSession


def stamp() -> str:
    """A name part that sorts by creation time and is unique."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versioned(path: str, kind: str, key: str | None = None) -> str:
    """A new sub-folder of ``path`` for one write of ``kind``; its name ends with the digest of ``key``, if given."""
    name = stamp() if key is None else f"{time.time_ns():020d}-{key_digest(key)}"
    return f"{path.rstrip('/')}/{kind}-{name}"


def key_digest(key: str) -> str:
    return hashlib.sha256(key.encode()).hexdigest()[:32]


def versions(spark: SparkSession, path: str, kinds) -> list[tuple[str, str]] | None:
    """``(kind, folder)`` of the finished versioned sub-folders of ``path``, oldest first.

    A write that is under way, or was broken off, has no ``_SUCCESS`` file yet
    and isn't listed. One listing looks at the sub-folders only, however many
    files they hold. Returns None when ``path`` does not exist.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(root):
        return None
    pattern = re.compile("(" + "|".join(map(re.escape, kinds)) + r")-\d{20}-[0-9a-f]{8,}")
    names = [f.getPath().getParent().getName() for f in store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "*/_SUCCESS")) or []]
    found = [(match[1], name) for name in names if (match := pattern.fullmatch(name))]
    return [(kind, f"{path.rstrip('/')}/{name}") for kind, name in sorted(found, key=lambda x: x[1].split("-", 1)[1])]


def latest(spark: SparkSession, path: str, kind: str) -> str | None:
    """The newest ``kind`` sub-folder of ``path``, or None."""
    found = versions(spark, path, [kind]) or []
    return found[-1][1] if found else None
