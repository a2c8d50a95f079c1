"""Session settings and the shared working folder.

Jobs that write (loads, exports, landing, topics) keep their tables under a
folder on shared storage. The folder comes from the session's
``spark.checkpoint.dir``, which a cluster sets to a location every executor
can reach; only a local session without that setting gets a fresh folder in
the machine's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for sessions this library builds itself (command line, tests).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stratiform", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        # With its scheme, so that code outside Spark writes to the same store.
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job's tables."""
    return f"{shared_folder(spark)}/stratiform/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps don't compute it again, and it outlives lost executors."""
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``, once per context.

    Executor-side code (the Python data sources) is pickled by reference, so
    workers must be able to import the package. Installations that already
    ship it (``--py-files``, an image) can skip this; it is harmless to repeat.
    """
    import os
    import zipfile

    import stratiform

    context = spark.sparkContext
    if getattr(context, "_stratiform_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(stratiform.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="stratiform-py-"), "stratiform.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as bundle:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    bundle.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._stratiform_shipped = True
