"""Test the batching, sampling and connected components helpers."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import rows
from cohortlens.llm.batches import slice_batches, rebatch_by_key
from cohortlens.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import create_dataframe
from tests.llm.plain import find_connected_components
from tests.support import collect_as_map


@pytest.fixture(scope="module", autouse=True)
def loaded_arrow():
    """Warm up Arrow: its first array imports pandas, which would otherwise count against the Hypothesis deadline."""
    pa.array([None], pa.string())


@given(st.lists(st.lists(st.none() | st.text(max_size=90), max_size=9), max_size=5))
def test_slice_batches_preserves_rows_in_order_and_bounds_size(groups):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in groups
    ]
    slices = [batch["text"].to_pylist() for batch in slice_batches(batches, size=100)]
    assert sum(slices, []) == sum(groups, [])
    assert all(
        part and sum(len((text or "").encode()) for text in part[:-1]) < 100
        for part in slices
    )


@given(st.lists(st.integers(0, 9)), st.integers(1, 7))
def test_rebatch_by_key_never_splits_groups(keys, batch_size):
    keys.sort()
    batches = (
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 3)
    ]
    assert sum(rebatched, []) == keys
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(
    spark, scattered
):
    chain = random.Random(1).sample(range(-150, 150), 300)
    hub_edges = [(5000, spoke) for spoke in range(1000, 1500)]
    edges = [*pairwise(chain), *hub_edges, (7000, 7001), (7001, 7000), (8000, 8000)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_dataframe(spark, [*edges, (None, 3)], EDGE_SCHEMA)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000)
    samples = [
        collect_as_map(rows.bounded_sample(df, "id", 50), "id", "id")
        for df in (ids_df, ids_df.repartition(7))
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 50
