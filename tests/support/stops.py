"""Fault injection helpers that simulate job failures and executor loss."""

import itertools
from contextlib import contextmanager
from unittest import mock

from tillhouse.sources import stored


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int):
    """Raise ``SimulatedJobFailure`` on the ``number``-th write, after its files are written but before it commits."""
    commit_counter = itertools.count(1)
    original_create = stored._TextFileStore.create

    def create_or_fail(*args):
        if next(commit_counter) == number:
            raise SimulatedJobFailure("stopped by the test")
        original_create(*args)

    with mock.patch.object(stored._TextFileStore, "create", create_or_fail):
        yield


def simulate_executor_loss(spark):
    """Unregister all shuffle output, as Spark does when the executors that wrote it are lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
