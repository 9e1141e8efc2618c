"""Test that results are unchanged when simulated executor loss drops shuffle outputs mid-run."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from clicksieve.plans import catalog, plain_sql
from tests.comparison import assert_matches_sql


@contextmanager
def losing_shuffle_outputs(
    spark, times: int = 25, pause: float = 0.3
) -> Iterator[None]:
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(pause):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.slow
@pytest.mark.parametrize("name", ["stream_dedup_events", "botnet_components"])
def test_query_matches_reference_sql_after_shuffle_output_loss(spark, tables, name):
    query = catalog()[name]
    with losing_shuffle_outputs(spark):
        assert_matches_sql(query(spark, tables), plain_sql(query), tables)
