import os
import uuid
from pathlib import Path

import pytest

from siteops.session import build_session
from siteops.storage.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("small"), EDGE_CASE_ROWS, base=data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def small_sql(small_dir):
    return connect(small_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Return a directory of sample tables with enough mines and machines to measure accuracy."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_sql(medium_dir):
    return connect(medium_dir)


@pytest.fixture
def embedded_database(spark, tmp_path):
    """Provide a factory that loads tables into a new in-memory Derby database and returns its URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )

    def create_database(tables):
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        for name, df in tables.items():
            # Derby converts unquoted identifiers to upper case.
            df = df.toDF(*map(str.upper, df.columns))
            varchar_columns = [
                f"{column} VARCHAR(200)"
                for column, dtype in df.dtypes
                if dtype == "string"
            ]
            df.write.option("createTableColumnTypes", ", ".join(varchar_columns)).jdbc(
                url, name
            )
        return url

    return create_database
