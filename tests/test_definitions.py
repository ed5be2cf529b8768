"""Check that every job with a reference SQL definition returns the same result as that definition."""

import pytest

from tests.support.results import assert_matches_sql
from tillhouse.definitions import list_definition_names, sql_definition
from tillhouse.jobs import get_all_jobs

JOBS = get_all_jobs()

pytestmark = pytest.mark.parametrize(
    "name", sorted(JOBS.keys() & list_definition_names())
)


def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(
        JOBS[name](spark, sample_folder), sql_definition(name), sample_folder
    )


def test_matches_sql_on_dirty_tables_with_large_data_conf(
    spark, rough_folder, as_if_large, name
):
    assert_matches_sql(
        JOBS[name](spark, rough_folder), sql_definition(name), rough_folder
    )


def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        JOBS[name](spark, empty_folder), sql_definition(name), empty_folder
    )
