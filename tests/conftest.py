import os
from functools import cache

import pytest

from clickweave.spark import build_local_session
from clickweave.storage.folders import Folder, scratch_scope
from tests.awkward import write_edge_case_dataset
from tests.builders import write_data_dir
from tests.comparison import DuckDBReference


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="what the queries run on, comma-separated: folders under TEST_DATA_DIR, or the generated awkward or empty",
    )


def pytest_generate_tests(metafunc):
    if "case" in metafunc.fixturenames:
        metafunc.parametrize(
            "case",
            metafunc.config.getoption("--tables").split(","),
            indirect=True,
            scope="module",
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # The suite's many short queries run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        # Timestamps must be handled in UTC regardless of the session time zone, so test in a zone far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_local_session(min(8, os.cpu_count()), settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Return a function that resolves a dataset name to its directory, generating the data if needed."""
    generators = {"awkward": write_edge_case_dataset, "empty": write_data_dir}

    @cache
    def resolve_data_dir(name):
        if name in generators:
            return generators[name](tmp_path_factory.mktemp(name))
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return resolve_data_dir


@pytest.fixture(scope="module")
def case(request, tables):
    """Provide a DuckDB reference for each dataset listed in ``--tables``."""
    return DuckDBReference(tables(request.param))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(autouse=True)
def scratch_space():
    with scratch_scope():
        yield
