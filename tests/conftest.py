import os
from uuid import uuid4

import pytest

from adgauge import build_session
from adgauge.registry import QUERIES
from tests.awkward import write_edge_case_tables
from tests.rows import values, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a realistic dataset: about 400 SKUs from 50 sellers over three months."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a small edge-case dataset with many ties, gaps, nulls and extreme values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query on only the given rows and returns the selected columns as sorted tuples."""

    def run_query(query, columns, **tables):
        result_rows = values(
            QUERIES[query](spark, write_tables(tmp_path / uuid4().hex, **tables)),
            *columns.split(),
        )
        return [
            tuple(
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in result_rows
        ]

    return run_query


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
