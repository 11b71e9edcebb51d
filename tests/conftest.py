from __future__ import annotations

from itertools import count

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import (
    create_local_session,
    create_session_with_options,
    write_tables,
)
from worklens import Warehouse


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, to get the query plans used for large tables."""
    return create_session_with_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def folder_with(tmp_path):
    """Return a factory that writes the given tables to a new directory, leaving all other tables empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"tables-{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
