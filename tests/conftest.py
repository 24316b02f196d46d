import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["raw_business", "raw_users", "raw_reviews", "landing_lines", "tagged_sentences",
          "lexicon", "word_vectors", "holidays"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[4]").appName("revlens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("revlens.output.dir", str(tmp_path_factory.mktemp("outputs")))
    yield session


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
