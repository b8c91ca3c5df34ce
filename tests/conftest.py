import os
from pathlib import Path

import pytest

from footfall.session import build_session, session_settings
from footfall.sources.schemas import SCHEMAS
from footfall.tuning import MAX_BROADCAST_RULE_BYTES, MAX_OWNERS_TO_SCAN, ROWS_PER_SLICE
from tests.odd_site import generate_edge_case_tables
from tests.support import table, write_site


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a 30-minute DST shift within the test data. It must not affect results.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_site(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return write_site(
        tmp_path_factory.mktemp("odd-site"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty-site"))


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so small inputs use the code paths for hot keys and large rule tables."""
    thresholds = {
        ROWS_PER_SLICE: 20,
        MAX_BROADCAST_RULE_BYTES: 0,
        MAX_OWNERS_TO_SCAN: 2,
    }
    with session_settings(
        spark, {setting.name: value for setting, value in thresholds.items()}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def make(spark):
    """Return a factory that builds a table from a subset of its columns, generating missing IDs."""

    def build_table(name: str, columns: str, *values: tuple):
        id_column = SCHEMAS[name].split()[0]
        records = [
            {id_column: row_id, **dict(zip(columns.split(), row))}
            for row_id, row in enumerate(values, 1)
        ]
        return table(spark, name, records)

    return build_table
