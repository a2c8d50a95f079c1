import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stratiform.session import RECOMMENDED_CONF

# Python workers started by Spark (including those that plan Python data
# sources) must import the package, as an installed package would be.
_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (_ROOT, os.environ.get("PYTHONPATH")) if p)

TABLES = [
    "api_responses",
    "profile_messages",
    "landed_objects",
    "staged_docs",
    "bronze_details",
    "silver_details",
    "gold_details",
    "load_log",
    "staging_load_docs",
]


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("stratiform-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "4").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_with_tables(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def compare_with_sql(df, sql: str, folder: str, scratch: str) -> tuple[int, int, int, int]:
    """(missing, extra, spark rows, sql rows) comparing a DataFrame with SQL as multisets."""
    out = os.path.join(scratch, "got")
    df.write.mode("overwrite").parquet(out)
    con = duck_with_tables(folder)
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    expected_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert got_cols == expected_cols, (got_cols, expected_cols)
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM got)").fetchone()[0]
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM expected)").fetchone()[0]
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_expected = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    return missing, extra, n_got, n_expected
