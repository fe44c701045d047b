from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.schemas import Table
from jobloom.session import build_session
from jobloom.sources.store import Store
from tests.comparing import create_duckdb_connection


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to check that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def expected(data_dir):
    """Run a reference SQL query against the input tables in DuckDB."""
    connection = create_duckdb_connection(data_dir)
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""

    def create_dataframe(schema: Table | str, *rows: tuple | dict):
        spark_schema = StructType.fromDDL(
            schema if isinstance(schema, str) else schema.ddl
        )
        records = [
            row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_dataframe


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def fill(store, frame):
    """Overwrite a table in the test store with the given rows."""

    def overwrite_table(table: Table, *rows: tuple | dict) -> None:
        with store.transaction() as transaction:
            transaction.replace(table, frame(table, *rows))

    return overwrite_table
