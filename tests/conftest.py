import os
from uuid import uuid4

import pytest

from requited.session import local_session
from requited.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.expectations", "tests.helpers")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="table sets to run every job on: awkward, empty, or folders in TEST_DATA_DIR (default: %(default)s)",
    )


def pytest_generate_tests(metafunc):
    if "tables_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "awkward,sf0.01").split(
            ","
        )
        metafunc.parametrize(
            "tables_dir", dataset_names, indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session("requited tests", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def tables_dir(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), {})
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"raw_{uuid4().hex}")
