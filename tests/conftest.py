"""Fixtures for a shared local Spark session and input directories. ``TEST_DATA_DIR`` points to the sample tables."""

import itertools
import os

import pytest

from tests.support.results import LARGE_DATA_CONF, settings
from tests.support.rough import write_dirty_tables
from tests.support.tables import write_tables
from tillhouse.session import local_session
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.scratch import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small test tables."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(spark, request):
    """Parametrize a test over the small-table and large-table code paths."""
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_folder():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that writes the given tables to a new input directory."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"input{next(counter)}", **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
