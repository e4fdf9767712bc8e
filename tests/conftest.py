import os
import tempfile

import duckdb
import pytest

from footfall.session import build_session

TABLES = ["access_lines", "corp_subscriptions", "company_names", "keyword_board", "typed_inputs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="footfall-tests-")
    session = build_session("local[4]", "footfall-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    return con


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="footfall-test-")


def normalize(value):
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> list[str]:
    """Rows as sorted, comparable text, doubles rounded to 6 places."""
    return sorted(repr(tuple(normalize(v) for v in r)) for r in records)
