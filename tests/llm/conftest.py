"""Fixtures for the corpus operators."""

import pytest

from tests.support.results import LARGE_DATA_CONF, settings
from tillhouse.llm.rows import BROADCAST_ROWS_SETTING


@pytest.fixture
def never_broadcast(spark):
    """Disable broadcast joins and force the large-corpus code paths on small test corpora."""
    with settings(spark, {**LARGE_DATA_CONF, BROADCAST_ROWS_SETTING: "-1"}):
        yield
