"""The incremental loads: staging -> bronze -> silver -> gold, and the run that chains them.

Each load is one Spark job that reads its source and target, keeps the
source rows new to the target (SQL NOT IN semantics), transforms them and
appends them to the target as one load. Loads insert only: they never
deduplicate within a batch and never update a known key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.operators import high_water_mark
from stratiform.plans import transforms
from stratiform.plans.layers import Appended, LayerStore
from stratiform.sources import export as csv_export

LAYERS = ("bronze", "silver", "gold")


def _source_rows(store: LayerStore, layer: str, source: str, incremental: bool):
    """The source rows a load of ``layer`` must consider, and the names of their loads.

    Loads insert only and test keys with NOT IN, and the target only grows
    between loads, so a source row that one load considered and did not add
    can never be added by a later one. An incremental load therefore reads
    only the source loads it has not read yet; a truncation of
    the target starts it over.
    """
    through = store.progress(layer, source) if incremental else None
    return store.newer_loads(source, through)


def pending_rows(store: LayerStore, candidates: DataFrame | None = None, incremental: bool = True) -> DataFrame:
    """Staged rows (or ``candidates`` among them) whose id is not yet in bronze."""
    staged = _source_rows(store, "bronze", "staging", incremental)[0] if candidates is None else candidates
    return transforms.new_staged_rows(staged, store.scan("bronze"))


def pending_count(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row: ``pending`` staged rows new to bronze (rows, not ids) and ``ready``."""
    pending = transforms.new_staged_rows(staged, bronze).agg(F.count(F.lit(1)).cast("long").alias("pending"))
    return pending.withColumn("ready", F.col("pending") > 0)


def load_bronze(store: LayerStore, candidates: DataFrame | None = None, incremental: bool = True) -> Appended:
    """Append staged documents whose id is not in bronze, typed into the bronze columns.

    ``candidates`` narrows the staged rows considered (for example the rows of
    the latest staging load); by default the staging loads bronze has not
    read yet are considered (all of staging with ``incremental=False``).
    """
    if candidates is not None:
        return store.append("bronze", transforms.type_staged(pending_rows(store, candidates)))
    staged, through = _source_rows(store, "bronze", "staging", incremental)
    added = store.append("bronze", transforms.type_staged(transforms.new_staged_rows(staged, store.scan("bronze"))))
    store.record_progress("bronze", "staging", through)
    return added


def load_silver(store: LayerStore, incremental: bool = True) -> Appended:
    """Append bronze rows whose short id is not in silver, cleansed."""
    bronze, through = _source_rows(store, "silver", "bronze", incremental)
    new = transforms.new_bronze_rows(bronze, store.scan("silver"))
    added = store.append("silver", transforms.cleanse(new))
    store.record_progress("silver", "bronze", through)
    return added


def _tracker_mark(store: LayerStore) -> int | None:
    """The largest tracker recorded by the last gold load, if gold has not changed since.

    The record names the gold load it describes; any later load or a
    truncation of gold makes it stale, and the caller scans gold instead.
    """
    mark = store.progress("gold", "tracker")
    if mark is None:
        return None
    value, load = mark[-1].split("@", 1)
    return int(value) if store.newest_load("gold") == load else None


def load_gold(store: LayerStore, incremental: bool = True) -> Appended:
    """Append silver rows whose id is not in gold, numbered after gold's largest tracker.

    The largest tracker comes from the record the previous gold load left
    (one small row) when gold has not changed since; otherwise from a scan of
    gold's tracker column.
    """
    gold = store.scan("gold")
    silver, through = _source_rows(store, "gold", "silver", incremental)
    new = transforms.new_silver_rows(silver, gold)
    mark = _tracker_mark(store) if incremental else None
    start = mark if mark is not None else high_water_mark(gold)
    added = store.append("gold", transforms.number_for_gold(new, start))
    store.record_progress("gold", "silver", through)
    if added.rows_added:
        largest = added.rows.agg(F.max(schemas.TRACKER)).first()[0]
        store.record_progress("gold", "tracker", [f"{largest}@{added.path.rstrip('/').rsplit('/', 1)[-1]}"])
    return added


@dataclass
class RunReport:
    """Rows added per layer by one gated run, and where gold was exported."""

    bronze: int = 0
    silver: int = 0
    gold: int = 0
    exported_to: str | None = None

    def rows(self):
        return [("bronze", self.bronze), ("silver", self.silver), ("gold", self.gold)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), "layer string, rows_added bigint")


def medallion_run(
    store: LayerStore,
    export_path: str | None = None,
    candidates: DataFrame | None = None,
    incremental: bool = True,
) -> RunReport:
    """If any staged row is pending, load bronze, silver and gold in turn, then export gold.

    The pending rows are those that the bronze load adds, so they are sought
    once: a run whose bronze load adds nothing ends there. Each layer is
    committed by its own append, in order.
    """
    bronze = load_bronze(store, candidates, incremental).rows_added
    if not bronze:
        return RunReport()
    report = RunReport(
        bronze=bronze, silver=load_silver(store, incremental).rows_added, gold=load_gold(store, incremental).rows_added
    )
    if export_path:
        csv_export.export_csv(store.scan("gold"), export_path)
        report.exported_to = export_path
    return report


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def daily_runs(store: LayerStore, history: DataFrame, export_path: str | None = None) -> list[tuple]:
    """Replay staged ``history`` one UTC day at a time, with a gated run after each day.

    On each day the day's rows are appended to staging, so staging holds every
    row staged up to that day, and the gated run loads what is new. A row
    staged on an earlier day that was not new then can never become new
    later: bronze only grows, so a key found in bronze, a NULL key against a
    non-empty bronze and a NULL in bronze all stay true. The run therefore
    only needs to consider the day's rows, and its cost follows one day's data
    rather than the whole history. The day list is one small row per day.
    Returns ``(day, layer, rows_added)`` tuples.
    """
    dated = history.withColumn("__day", utc_day("loaded_at"))
    days = [r["__day"] for r in dated.select("__day").distinct().orderBy("__day").collect()]
    results = []
    for day in days:
        staged = store.append(
            "staging", dated.where(F.col("__day") == F.lit(day)).select("raw", "file_name", "loaded_at")
        )
        report = medallion_run(store, export_path, candidates=staged.rows)
        results.extend((day, layer, added) for layer, added in report.rows())
    return results


def runs_by_commit(store: LayerStore, source_loads: DataFrame, documents: DataFrame, export_path: str | None = None) -> list[tuple]:
    """One gated run at the end of each UTC day on which loads into a growing staging table committed.

    ``source_loads`` (load_id, committed_at) tell when the ``documents``
    (load_id, file_name, raw) of each load became visible: when it committed,
    however early it started; never, if it didn't. Documents of other loads are
    ignored. They are laid out by the day of their commit once, so that each
    run reads the loads of its day and no others: a document that an earlier
    run passed over can't become new, since layers only grow.

    Returns ``(run_date, new_loads, new_documents, bronze, silver, gold)``, the
    last three being the rows added. The list of days has one small row each.
    """
    committed = source_loads.where(F.col("committed_at").isNotNull()).select("load_id", "committed_at", utc_day("committed_at").alias("__day"))
    visible = documents.join(committed, "load_id").select("raw", "file_name", F.col("committed_at").alias("loaded_at"), "__day")
    staged = store.append("staging", visible, partition="__day").rows
    loads_of = {r["__day"]: r["count"] for r in committed.groupBy("__day").count().collect()}
    documents_of = {r["__day"]: r["count"] for r in staged.groupBy("__day").count().collect()}
    results = []
    for day in sorted(loads_of):
        report = RunReport()
        if documents_of.get(day):
            candidates = staged.where(F.col("__day") == F.lit(day)).drop("__day")
            report = medallion_run(store, export_path, candidates)
        results.append((day, loads_of[day], documents_of.get(day, 0), report.bronze, report.silver, report.gold))
    return results
