"""Shared pytest fixtures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from threading import Event

import pytest

from holdfast.operators import joins, ordered
from holdfast.operators.bundles import Bundle
from holdfast.session import build_session
from tests.rough_tables import write_fuzzed_tables
from tests.support import make_table_df, sample_tables_dir, make_tenure_bundle


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the smallest sample tables."""
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_tables(spark, tables, tmp_path_factory):
    """Write a copy of the sample tables fuzzed with edge-case values."""
    return write_fuzzed_tables(tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def bundle(spark):
    """Return a model bundle that predicts churn for customers in their first year."""
    return Bundle.newest(make_table_df(spark, "model_bundles", [make_tenure_bundle()]))


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that a few hundred rows trigger the slicing and salting used for large tables."""
    monkeypatch.setattr(ordered, "SLICE_ROWS", 40)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALTS", 4)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def small_splits(spark):
    """Return a context manager that lowers the input partition size so that small files are split across tasks."""

    @contextmanager
    def use_small_splits():
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    return use_small_splits


@pytest.fixture
def losing_shuffles(spark):
    """Return a context manager that simulates executor loss by dropping all shuffle output whenever a job starts."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()

    def drop_shuffle_outputs(stop_event: Event) -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids |= new_job_ids
        return affected_job_ids

    @contextmanager
    def simulate_shuffle_loss():
        with ThreadPoolExecutor(1) as pool:
            affected_jobs_future = pool.submit(
                drop_shuffle_outputs, stop_event := Event()
            )
            try:
                yield
            finally:
                stop_event.set()
        assert affected_jobs_future.result()

    return simulate_shuffle_loss
