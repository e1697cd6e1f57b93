"""Test query results under repeated shuffle output loss, simulating lost executors."""

import threading
from contextlib import contextmanager

import pytest

from cohortlens.llm import queries


@contextmanager
def losing_shuffle_output(spark, first_pause):
    """Repeatedly unregister all map output, with exponential backoff so a slow machine can still finish a stage."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    stop_event = threading.Event()

    def remove_map_outputs(pause=first_pause):
        while not stop_event.wait(pause):
            tracker.removeOutputsOnExecutor(spark_env.executorId())
            pause *= 1.3

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.byte_balanced_shards,
        queries.conversation_prefixes,
        queries.manifest_proofs,
    ],
)
def test_lost_shuffle_output_does_not_change_results(
    spark, small_tables, scattered, query
):
    expected = sorted(query(spark, small_tables).collect())
    with losing_shuffle_output(spark, first_pause=0.15):
        assert sorted(query(spark, small_tables).collect()) == expected
