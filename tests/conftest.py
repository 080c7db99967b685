import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-tests-")
    session = (SparkSession.builder.master("local[4]").appName("reviewlake-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{shared}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{shared}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-test-")


def duck(folder: str):
    con = duckdb.connect()
    for table in ("review_rows", "landed_files", "vote_snapshots"):
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows):
    """Rows as sorted tuples with floats rounded, for order-insensitive comparison."""
    out = []
    for row in rows:
        values = []
        for v in row:
            if type(v).__module__ == "numpy":
                v = v.item()
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
                v = dt.datetime(v.year, v.month, v.day)
            if v is not None and type(v).__name__ in ("NaTType", "NAType"):
                v = None
            if isinstance(v, float):
                # Integral floats come from nullable integer columns in pandas.
                v = None if v != v else (int(v) if v.is_integer() else round(v, 9))
            values.append(v)
        out.append(tuple(values))
    return sorted(out, key=repr)
