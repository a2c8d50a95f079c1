"""Every job of the library as a function of (spark, folder).

``folder`` holds the current tables of a deployment as Parquet files named
after them: ``api_responses``, ``profile_messages``, ``landed_objects``,
``staged_docs``, ``bronze_details``, ``silver_details``, ``gold_details`` and
``load_log``, and for staging that grows ``staging_loads`` and
``staging_load_docs``. Read-only jobs return a DataFrame over those tables. Jobs that
write (loads, ingests, exports, drains) open a layer store in a new working
folder under the session's shared checkpoint folder whose tables start from
the given tables as read-only snapshots, so nothing is copied and the given
tables are never modified; they then run and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions import (
    blank_to_sentinel,
    cast_coordinate,
    normalize_phone,
    null_to_sentinel,
    recode_gender,
    replace_domain,
    short_id,
    timestamp_to_minute,
)
from stratiform.operators import high_water_mark as _high_water_mark
from stratiform.plans import audit, erasure, growth, loads, people, quality, quarantine, replay, transforms
from stratiform.plans.layers import LayerStore
from stratiform.session import new_work_folder
from stratiform.sources import api, compaction, export, landing, staging, topic
from stratiform.sources.tables import read_table, stream_table
from stratiform.streaming import customers as _customers
from stratiform.streaming import drain as _drain
from stratiform.streaming import fetch as _fetch
from stratiform.streaming import produce as _produce

RECENT_AS_OF = "2024-03-31T12:00:00Z"
# Sends profiles only to test the flow.
TEST_ACCOUNT = "loadcheck_bot"
# API calls that one task makes, as long as there are not more tasks than the second number.
CALLS_PER_TASK, MOST_CALLING_TASKS = 10_000, 10_000

_LAYER_SOURCES = {
    "staging": "staged_docs",
    "bronze": "bronze_details",
    "silver": "silver_details",
    "gold": "gold_details",
    "load_log": "load_log",
}


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _store(spark: SparkSession, folder: str, purpose: str, restore=()) -> LayerStore:
    """A working store whose ``restore`` tables start from ``folder``'s tables; the rest are empty."""
    base = {table: f"{folder.rstrip('/')}/{_LAYER_SOURCES[table]}.parquet" for table in restore}
    return LayerStore(spark, new_work_folder(spark, purpose), base=base, new_root=True)


# --- previews and cleansing rules (read only) --------------------------------


def bronze_preview(spark, folder):
    """Every staged document typed into the bronze columns, first column named key_id."""
    return transforms.type_staged(_t(spark, folder, "staged_docs"), first_name="key_id")


def silver_cleanse(spark, folder):
    """The silver rules applied to every bronze row."""
    return transforms.cleanse(_t(spark, folder, "bronze_details"))


def silver_preview(spark, folder):
    """Bronze rows the silver load would add, cleansed, with '' id_name as a real NULL."""
    new = transforms.new_bronze_rows(_t(spark, folder, "bronze_details"), _t(spark, folder, "silver_details"))
    return transforms.cleanse(new, id_name_sentinel=None, phone_name="phone_number")


def short_ids(spark, folder):
    """The five-character short id of every bronze row."""
    return _t(spark, folder, "bronze_details").select(short_id("id").alias("id"))


def recoded_genders(spark, folder):
    """Bronze gender with exactly 'male'/'female' capitalized."""
    return _t(spark, folder, "bronze_details").select("id", recode_gender("gender").alias("gender"))


def cast_coordinates(spark, folder):
    """Bronze latitude and longitude as 64-bit doubles; text that is not a number fails."""
    return _t(spark, folder, "bronze_details").select(
        "id", cast_coordinate("latitude", "latitude").alias("latitude"),
        cast_coordinate("longitude", "longitude").alias("longitude"),
    )


def replace_email_domain(spark, folder):
    """Bronze emails with every literal example.com replaced by yahoo.com."""
    return _t(spark, folder, "bronze_details").select("id", replace_domain("email").alias("email"))


def id_name_sentinel(spark, folder):
    """Bronze id_name with '' turned into the text NULL."""
    return _t(spark, folder, "bronze_details").select("id", blank_to_sentinel("id_name").alias("id_name"))


def id_value_passthrough(spark, folder):
    """Bronze id_value carried unchanged, NULL included."""
    return _t(spark, folder, "bronze_details").select("id", null_to_sentinel("id_value").alias("id_value"))


def timestamps_to_minute(spark, folder):
    """Birth and registration times at minute precision on their own wall clock."""
    return _t(spark, folder, "bronze_details").select(
        "id", timestamp_to_minute("dob", "dob").alias("dob"),
        timestamp_to_minute("registered_date", "registered_date").alias("registered_date"),
    )


def normalize_phones(spark, folder):
    """Bronze phones reduced to digits, with +1 before exactly ten."""
    return _t(spark, folder, "bronze_details").select("id", normalize_phone("phone").alias("phone"))


# --- incremental filters and numbering (read only) ---------------------------


def new_staged_rows(spark, folder):
    """Staged documents whose JSON id is not yet in bronze (NOT IN semantics)."""
    return transforms.new_staged_rows(_t(spark, folder, "staged_docs"), _t(spark, folder, "bronze_details")).select(
        "raw", "file_name", "loaded_at"
    )


def new_bronze_rows(spark, folder):
    """Bronze rows whose short id is not yet in silver (NOT IN semantics)."""
    return transforms.new_bronze_rows(_t(spark, folder, "bronze_details"), _t(spark, folder, "silver_details"))


def skipped_bronze_rows(spark, folder):
    """Bronze rows whose short id is already a silver id."""
    return transforms.skipped_bronze_rows(_t(spark, folder, "bronze_details"), _t(spark, folder, "silver_details"))


def new_silver_rows(spark, folder):
    """Silver rows whose id is not yet in gold (NOT IN semantics)."""
    return transforms.new_silver_rows(_t(spark, folder, "silver_details"), _t(spark, folder, "gold_details"))


def pending_count(spark, folder):
    """Staged rows not yet in bronze, and whether the layered loads would run."""
    return loads.pending_count(_t(spark, folder, "staged_docs"), _t(spark, folder, "bronze_details"))


def high_water_mark(spark, folder):
    """The largest gold tracker, or 0 for an empty gold."""
    return _high_water_mark(_t(spark, folder, "gold_details"))


def distinct_id_values(spark, folder):
    """The distinct silver id_value values, NULL included."""
    return _t(spark, folder, "silver_details").select("id_value").distinct()


def gold_preview(spark, folder):
    """Silver rows not yet in gold, numbered from 1 in tracker order."""
    new = transforms.new_silver_rows(_t(spark, folder, "silver_details"), _t(spark, folder, "gold_details"))
    return transforms.number_for_gold(new, 0)


def assign_trackers(spark, folder):
    """Every silver row numbered after gold's largest tracker."""
    gold = _t(spark, folder, "gold_details")
    return transforms.number_for_gold(_t(spark, folder, "silver_details"), _high_water_mark(gold))


def first_load_gold(spark, folder):
    """The gold rows a first load of every staged document through empty layers would give."""
    bronze = transforms.type_staged(_t(spark, folder, "staged_docs"))
    return transforms.number_for_gold(transforms.cleanse(bronze), 0)


def sort_gold_by_tracker(spark, folder):
    """Gold in ascending tracker order."""
    return _t(spark, folder, "gold_details").orderBy(F.col(schemas.TRACKER).asc_nulls_last())


def scan_layer(spark, folder):
    """The whole gold table as it is, read with its declared schema."""
    return spark.read.schema(schemas.GOLD).parquet(f"{folder.rstrip('/')}/gold_details.parquet")


# --- load history ------------------------------------------------------------


def recent_loads(spark, folder):
    """Staging loads in the hour up to a fixed as-of time."""
    return audit.recent_loads(_t(spark, folder, "load_log"), as_of=RECENT_AS_OF)


def loads_by_pipe(spark, folder):
    """Every load made by the profiles pipe."""
    return audit.loads_by_pipe(_t(spark, folder, "load_log"))


def loads_newest_first(spark, folder):
    """The load history, newest load first."""
    return audit.loads_newest_first(_t(spark, folder, "load_log"))


def ingest_status(spark, folder):
    """Landed files loaded in their current version, files pending, and the last load time."""
    return audit.ingest_status(_t(spark, folder, "landed_objects"), _t(spark, folder, "load_log"))


# --- API responses and the topic (read only) ---------------------------------


def unwrap_responses(spark, folder):
    """The first result of each successful API response, as JSON text."""
    return api.unwrap_responses(_t(spark, folder, "api_responses"))


def flatten_profiles(spark, folder):
    """The 20 flat profile fields of each successful API response."""
    return api.flatten_profiles(_t(spark, folder, "api_responses"))


def compose_text(spark, folder):
    """The composed country, address and timezone texts of each API profile."""
    return api.composed_texts(_t(spark, folder, "api_responses"))


def json_roundtrip(spark, folder):
    """Each flat API profile encoded as UTF-8 JSON and decoded back."""
    return api.json_roundtrip(_t(spark, folder, "api_responses"))


def read_topic(spark, folder):
    """Every topic message decoded into the typed profile columns."""
    return topic.decode_messages(_t(spark, folder, "profile_messages"))


def latest_per_username(spark, folder):
    """For each username on the topic, its highest-offset message."""
    return topic.latest_per_username(_t(spark, folder, "profile_messages"))


def shared_usernames(spark, folder):
    """Usernames on the topic carried by more than one profile id."""
    return topic.shared_usernames(_t(spark, folder, "profile_messages"))


def drain_run_summary(spark, folder):
    """Messages a drain handles before the first undecodable one, and the objects they leave."""
    return topic.drain_summary(_t(spark, folder, "profile_messages"))


# --- loads that write ----------------------------------------------------------


def load_bronze(spark, folder):
    """Append staged documents new to bronze, typed; returns the rows added."""
    store = _store(spark, folder, "load-bronze", restore=("staging", "bronze"))
    return loads.load_bronze(store).rows


def load_silver(spark, folder):
    """Append bronze rows whose short id is new to silver, cleansed; returns the rows added."""
    store = _store(spark, folder, "load-silver", restore=("bronze", "silver"))
    return loads.load_silver(store).rows


def load_gold(spark, folder):
    """Append silver rows new to gold, numbered after the largest tracker; returns the rows added."""
    store = _store(spark, folder, "load-gold", restore=("silver", "gold"))
    return loads.load_gold(store).rows


def truncate_gold_and_reload(spark, folder):
    """Empty gold, keeping its schema, reload it from silver, and return gold."""
    store = _store(spark, folder, "reload-gold", restore=("silver", "gold"))
    store.truncate("gold")  # keeps the schema; the given gold stays untouched
    loads.load_gold(store)
    return store.scan("gold")


def append_positional(spark, folder):
    """Append the preview-typed staged rows (first column key_id) to bronze by position."""
    store = _store(spark, folder, "append-bronze", restore=("staging", "bronze"))
    store.append("bronze", transforms.type_staged(store.scan("staging"), first_name="key_id"))
    return store.scan("bronze")


def medallion_run(spark, folder):
    """The gated bronze, silver and gold loads with a gold export; rows added per layer."""
    store = _store(spark, folder, "medallion", restore=("staging", "bronze", "silver", "gold"))
    report = loads.medallion_run(store, export_path=f"{store.root}/export")
    return report.to_frame(spark)


def daily_incremental_runs(spark, folder):
    """Replay staging one UTC day at a time: each day ends with a gated run, which commits every layer and exports gold."""
    store = _store(spark, folder, "daily", restore=("bronze", "silver", "gold"))
    added = loads.daily_runs(store, _t(spark, folder, "staged_docs"), f"{store.root}/export")
    return spark.createDataFrame(added, "day date, layer string, rows_added bigint")


def incremental_medallion_runs(spark, folder):
    """A gated run at the end of each UTC day on which loads into the growing staging table committed."""
    store = _store(spark, folder, "incremental", restore=("bronze", "silver", "gold"))
    added = loads.runs_by_commit(store, _t(spark, folder, "staging_loads"), _t(spark, folder, "staging_load_docs"), f"{store.root}/export")
    return spark.createDataFrame(
        added, "run_date date, new_loads bigint, new_documents bigint, bronze_rows bigint, silver_rows bigint, gold_rows bigint"
    )


def replay_all_days(spark, folder):
    """The tables and counts of ``daily_incremental_runs`` worked out for all days at once, with one commit a layer and one export."""
    store = _store(spark, folder, "replay", restore=("bronze", "silver", "gold"))
    return replay.replay_days(store, _t(spark, folder, "staged_docs"), export_path=f"{store.root}/export")


# --- export --------------------------------------------------------------------


def export_gold_csv(spark, folder):
    """Export gold as gzip CSV parts and read them back in part order."""
    root = new_work_folder(spark, "export")
    export.export_csv(_t(spark, folder, "gold_details"), f"{root}/gold")
    return export.read_export(spark, f"{root}/gold")


def decompress_export(spark, folder):
    """Export gold, turn the gzip parts into plain CSV with one header, and read it back."""
    root = new_work_folder(spark, "decompress")
    export.export_csv(_t(spark, folder, "gold_details"), f"{root}/gold")
    export.decompress_export(spark, f"{root}/gold", f"{root}/plain")
    return export.read_plain(spark, f"{root}/plain")


# --- staging loads -------------------------------------------------------------


def bulk_load_json(spark, folder):
    """Strict bulk load of every landed file into staging; fails on any malformed file."""
    store = _store(spark, folder, "bulk-load", restore=("load_log",))
    classified = staging.classify(_t(spark, folder, "landed_objects"))
    staging.strict_check(classified)
    at = staging.load_time()
    staged = store.append("staging", staging.staged_rows(classified, at))
    store.append("load_log", staging.log_rows(classified, at, pipe_name=None))
    return staged.rows.select("raw", "file_name")


def compact_landing(spark, folder):
    """Pack the landed files into few JSON Lines files and stage those strictly; malformed files are set aside."""
    store = _store(spark, folder, "compact", restore=("load_log",))
    landed = staging.classify(_t(spark, folder, "landed_objects"))
    landed.where(~F.col("ok")).drop("ok").write.parquet(f"{store.root}/set-aside")
    compaction.pack(landed, f"{store.root}/packed")
    packed = staging.classify(compaction.unpack(spark, f"{store.root}/packed"))
    staging.strict_check(packed)
    at = staging.load_time()
    staged = store.append("staging", staging.staged_rows(packed, at))
    store.append("load_log", staging.log_rows(packed, at, pipe_name=None))
    return staged.rows.select("file_name", "raw")


def auto_ingest_landing(spark, folder):
    """Stage landed files the load log has never recorded, as a stream; bad files are logged and skipped."""
    from stratiform.streaming.ingest import auto_ingest

    store = _store(spark, folder, "auto-ingest", restore=("load_log",))
    files = stream_table(spark, folder, "landed_objects", schemas.LANDED_OBJECT)
    auto_ingest(store, files, f"{store.root}/checkpoint")
    return store.scan("staging").select("raw", "file_name")


def refresh_ingest(spark, folder):
    """Stage landed files whose current version the load log has not recorded."""
    from stratiform.streaming.ingest import ingest_batch

    store = _store(spark, folder, "refresh", restore=("load_log",))
    return ingest_batch(store, _t(spark, folder, "landed_objects"), only_unlogged=False).rows.select("raw", "file_name")


def load_history(spark, folder):
    """The audit rows one lenient load of every landed file appends to the load log."""
    store = _store(spark, folder, "load-history")
    classified = staging.classify(_t(spark, folder, "landed_objects"))
    logged = store.append("load_log", staging.log_rows(classified, staging.load_time()))
    return logged.rows.drop("pipe_name")


# --- topic, landing and end-to-end ---------------------------------------------


def recorded_topic_stream(spark: SparkSession, folder: str, table: str = "profile_messages") -> DataFrame:
    """The recorded topic ``<folder>/<table>.parquet`` read as a stream."""
    return stream_table(spark, folder, table, schemas.TOPIC_MESSAGE)


def _run_drain(spark, messages, root) -> _drain.Drain:
    runner = _drain.Drain(f"{root}/landing", f"{root}/manifest", f"{root}/checkpoint")
    try:
        runner.run(messages)
    except _drain.DrainStopped as stop:
        # The objects before the first undecodable message are landed.
        messages.sparkSession.createDataFrame([(stop.offset,)], "offset bigint").write.parquet(f"{root}/stopped-at")
    return runner


def drain_topic(spark, folder):
    """Drain the recorded topic into one object per username; the run stops at the first bad message."""
    root = new_work_folder(spark, "drain")
    return _run_drain(spark, recorded_topic_stream(spark, folder), root).landed(spark)


def write_keyed_objects(spark, folder):
    """Write the latest usable message of each username as its object and read them back."""
    root = new_work_folder(spark, "keyed")
    latest = topic.latest_per_username(_t(spark, folder, "profile_messages"))
    landing.write_objects(latest.select("username", F.col("value").alias("content")), f"{root}/landing")
    objects = landing.read_objects(spark, f"{root}/landing")
    username = F.regexp_extract(F.col("path"), r"^customer_details/(.*)\.json$", 1)
    return objects.select(username.alias("username"), "content")


def fetch_profiles(spark, folder):
    """Make every recorded API call anew, as a stream that can stop and resume, and log the outcome of each."""
    root = new_work_folder(spark, "fetch")
    ids = _t(spark, folder, "api_responses").agg(F.min("request_id").alias("first"), F.max("request_id").alias("last"), F.count("*").alias("calls")).head()
    if not ids["calls"]:
        return api.call_outcomes(_t(spark, folder, "api_responses"))
    tasks = min(ids["calls"] // CALLS_PER_TASK + 1, MOST_CALLING_TASKS)
    calls = _fetch.fetch_calls(spark, f"{folder.rstrip('/')}/api_responses.parquet", ids["first"], ids["last"], tasks, source="recorded_api")
    _fetch.log_calls(calls, f"{root}/calls", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/calls")


def produce_profiles(spark, folder):
    """Publish every successful response's flat profile to a topic and read the topic back."""
    root = new_work_folder(spark, "produce")
    published = topic.FileTopic(spark, f"{root}/topic", new=True)
    stream = stream_table(spark, folder, "api_responses", schemas.API_RESPONSES)
    _produce.produce(stream, published, f"{root}/checkpoint")
    messages = published.read()
    return messages.select(
        topic.header_value("request_id").cast("long").alias("request_id"),
        F.col("value").cast("string").alias("value"),
    )


def _through_layers(spark, store: LayerStore, objects: DataFrame) -> DataFrame:
    """Stage landed objects once each and load them through the (empty) layers; gold rows."""
    from stratiform.streaming.ingest import ingest_batch

    ingest_batch(store, objects)
    loads.load_bronze(store)
    loads.load_silver(store)
    loads.load_gold(store)
    return store.scan("gold")


def topic_to_gold(spark, folder):
    """Drain the recorded topic, stage the landed objects and load them into empty layers."""
    store = _store(spark, folder, "topic-to-gold")
    runner = _run_drain(spark, recorded_topic_stream(spark, folder), f"{store.root}/drain")
    return _through_layers(spark, store, landing.read_objects(spark, runner.landing_root))


def api_to_gold(spark, folder):
    """Publish the recorded API responses, drain by username, stage and load into empty layers."""
    store = _store(spark, folder, "api-to-gold")
    published = topic.FileTopic(spark, f"{store.root}/topic", new=True)
    _produce.produce(
        stream_table(spark, folder, "api_responses", schemas.API_RESPONSES),
        published,
        f"{store.root}/produce-checkpoint",
    )
    runner = _run_drain(spark, published.stream(), f"{store.root}/drain")
    return _through_layers(spark, store, landing.read_objects(spark, runner.landing_root))


# --- people ------------------------------------------------------------------------


def contact_history(spark, folder):
    """Every email and phone each person had on the topic, as versions; messages without a profile are set aside."""
    contacts, others = people.contact_messages(_t(spark, folder, "profile_messages"))
    others.write.parquet(f"{new_work_folder(spark, 'contact-history')}/set-aside")
    return people.contact_history(contacts)


def trace_people(spark, folder):
    """How many rows each person has on the topic, in the landing area, in staging and in each layer."""
    tables = ("profile_messages", "landed_objects", "staged_docs", "bronze_details", "silver_details", "gold_details")
    return people.trace_people(*[_t(spark, folder, name) for name in tables])


def linked_accounts(spark, folder):
    """Which profile ids on the topic are one customer, by the emails and usernames they ever shared."""
    return people.linked_accounts(_t(spark, folder, "profile_messages"))


def erase_account(spark, folder, username=TEST_ACCOUNT):
    """Write every table anew without the rows of one account; rows removed and kept by table."""
    names = dict.fromkeys([*erasure.TEXTS, *erasure.BY_ID, *erasure.BY_USERNAME, *erasure.FILES])
    counts = erasure.erase_account({name: _t(spark, folder, name) for name in names}, username, new_work_folder(spark, "erased"))
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


def current_customers(spark, folder):
    """One numbered row per person on the topic, as their latest usable message has them."""
    root = new_work_folder(spark, "customers")
    table = _customers.CustomerTable(spark, f"{root}/tables")
    table.follow(recorded_topic_stream(spark, folder), f"{root}/checkpoint")
    return table.current()


def customer_growth(spark, folder):
    """New and total customers per country and month of registration, with each country's share."""
    return growth.customer_growth(_t(spark, folder, "gold_details"))


# --- data-quality reports --------------------------------------------------------


def short_id_collisions(spark, folder):
    """Short ids shared by several full ids in bronze (people a later silver load would skip)."""
    return quality.short_id_collisions(_t(spark, folder, "bronze_details"))


def load_outcomes_by_day(spark, folder):
    """Files, rows loaded and rejected, and failed files per UTC day and table."""
    return quality.load_outcomes_by_day(_t(spark, folder, "load_log"))


def ignored_updates(spark, folder):
    """Staged changes of email or phone for people already in bronze, which loads ignore."""
    return quality.ignored_updates(_t(spark, folder, "staged_docs"), _t(spark, folder, "bronze_details"))


def quarantine_profiles(spark, folder):
    """Profiles that would stop or block a load, with their problems; they are set aside, and the other staged ones staged anew."""
    store = _store(spark, folder, "quarantine")
    staged = quarantine.with_problems(_t(spark, folder, "staged_docs"), F.col("raw"))
    store.append("staging", staged.where(F.size("problems") == 0).drop("problems"))
    sources = {
        "topic": (quarantine.with_problems(_t(spark, folder, "profile_messages"), topic.value_text(), username=True), "offset"),
        "landing": (quarantine.with_problems(_t(spark, folder, "landed_objects"), F.col("content")), "path"),
        "staging": (staged, "file_name"),
    }
    return quarantine.set_aside(sources, f"{store.root}/quarantine")
