"""Shared Spark session and table fixtures."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casewright.session import SINGLE_MACHINE_SETTINGS, build_session
from casewright.sources.tables import Tables
from tests.odd_rows import EDGE_CASE_ROWS, TABLES_WITHOUT_DUPLICATES
from tests.support import create_arrow_table

TEST_SETTINGS = {
    **SINGLE_MACHINE_SETTINGS,
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    # Use an unusual UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def build_edge_case_table(name):
    return create_arrow_table(
        name, EDGE_CASE_ROWS[name] * (1 if name in TABLES_WITHOUT_DUPLICATES else 2)
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        key: str(tmp_path_factory.mktemp("spark"))
        for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir")
    }
    return build_session("casewright tests", TEST_SETTINGS | dir_settings)


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory):
    """Write the TEST_SCALE sample tables with edge-case rows appended and return their directory."""
    table_dir = tmp_path_factory.mktemp("tables")
    for name in EDGE_CASE_ROWS:
        sample = pq.read_table(
            samples / os.environ.get("TEST_SCALE", "sf0.01") / f"{name}.parquet"
        )
        pq.write_table(
            pa.concat_tables([sample, build_edge_case_table(name).cast(sample.schema)]),
            table_dir / f"{name}.parquet",
        )
    return str(table_dir)


@pytest.fixture(scope="session")
def data(data_dir):
    """Load each test table as a list of dicts, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in EDGE_CASE_ROWS
    }


@pytest.fixture(scope="session")
def sql(data_dir):
    """Yield a function that runs DuckDB SQL against the test tables and returns an Arrow table."""
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def odd_frames(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("odd")
    for name in EDGE_CASE_ROWS:
        pq.write_table(build_edge_case_table(name), table_dir / name)
    return {name: spark.read.parquet(str(table_dir / name)) for name in EDGE_CASE_ROWS}


@pytest.fixture
def tables(spark, data_dir, tmp_path):
    """Return a resolver over the test tables, with an empty store."""
    return Tables(spark, data_dir, str(tmp_path / "store"))


@pytest.fixture
def odd_tables(spark, odd_frames, tmp_path):
    """Return a resolver over only the edge-case rows, with an empty store."""
    return Tables(spark, store=str(tmp_path / "store"), sources=odd_frames)


@pytest.fixture
def output(tmp_path):
    """Return a temporary output path for reports."""
    return str(tmp_path / "output")
