"""Build a prefix trie of conversation turns and measure the savings from computing each shared prefix only once.

Each conversation is represented by its path, the 128-bit digests of its turns, so no text is shuffled. Paths are
sorted and range-partitioned into shards of bounded size, regardless of shared prefixes: a system prompt used by a
third of all conversations simply spans many shards. Each shard dictionary-encodes its turns, builds a ternary search
tree, and aggregates its nodes in one traversal.

In sorted order, the nodes shared by adjacent shards are the common prefix of the two paths at their boundary. Given
that prefix length, each shard computes partial child, leaf and savings counts for these boundary nodes that can be
summed across shards. Only boundary nodes are merged. All other nodes are finalized within their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, spark_partition_id

from cohortlens.execution import broadcast_if_small, checkpoint, stored
from cohortlens.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from cohortlens.llm.ternary_tree import ROOT, TernaryTree
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise

SHARD_TURNS = 50_000

_DIGEST_BYTES = 16
_NO_NEIGHBOUR = -1

_ADDITIVE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_ADDITIVE_COLUMNS)
# ``node`` and ``parent`` identify boundary nodes by a hash of their path, and are null for all other nodes.
_PARTIAL_NODE_SCHEMA = (
    "".join(f"{name} bigint, " for name in NODE_COLUMNS)
    + "node binary, parent binary, ends array<bigint>"
)


def _build_conversation_paths(
    turns: DataFrame, conv_ids: DataFrame | None, token_count_sql: str
) -> DataFrame:
    """Return each conversation's ``path`` and the ``sizes`` of its turns."""
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    digest = f"unhex(left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), {2 * _DIGEST_BYTES}))"
    step_sql = f"struct(turn, {digest} AS digest, coalesce(bigint({token_count_sql}), 0) AS size) AS step"
    step_dfs = [turns.selectExpr("bigint(conv_id) AS conv_id", step_sql)]
    if conv_ids is not None:
        step_dfs.append(conv_ids.selectExpr("bigint(conv_id) AS conv_id"))
    all_steps = union_all(step_dfs).filter("conv_id IS NOT NULL")
    return summarise(
        all_steps, ["conv_id"], {"steps": "sort_array(collect_list(step))"}
    ).selectExpr(
        "conv_id",
        "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
        "steps.size AS sizes",
    )


def _common_prefix_turns(path: bytes, other_path: bytes) -> int:
    return len(commonprefix([path, other_path])) // _DIGEST_BYTES


def _iter_boundary_nodes(
    path: bytes, terminal_node: int, parents: list[int], shared_depth: int
) -> Iterator[tuple[int, bytes]]:
    """Yield nodes from the root toward ``terminal_node``, up to ``shared_depth``, with shard-independent path hashes."""
    path_nodes = [terminal_node]
    path_hash = hashlib.sha256()
    while path_nodes[-1] != ROOT:
        path_nodes.append(parents[path_nodes[-1]])
    for depth, node in zip(range(shared_depth + 1), reversed(path_nodes)):
        yield node, path_hash.digest()
        path_hash.update(path[depth * _DIGEST_BYTES : (depth + 1) * _DIGEST_BYTES])


def _build_shard_nodes(
    shard: pa.RecordBatch, shared_before: int, shared_after: int
) -> pa.RecordBatch:
    """Build a sorted shard's nodes, given the number of prefix turns it shares with the previous and next shards."""
    rows = zip(shard["path"].to_pylist(), shard["conv_id"].to_pylist())
    ids_by_path = {
        path: [conv_id for _, conv_id in group]
        for path, group in groupby(rows, lambda row: row[0])
    }
    paths = list(ids_by_path)
    first_rows = lengths_to_offsets([len(ids) for ids in ids_by_path.values()])[:-1]
    digests = np.frombuffer(b"".join(paths), f"S{_DIGEST_BYTES}")
    _, first_indices, turn_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    sizes = shard["sizes"].take(first_rows).flatten().to_numpy()[first_indices].tolist()
    offsets = lengths_to_offsets([len(path) // _DIGEST_BYTES for path in paths])

    tree = TernaryTree()
    terminal_nodes = tree.insert_sorted(
        [turn_ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    )
    terminal_ids = dict(zip(terminal_nodes, ids_by_path.values()))
    num_nodes = len(tree.symbols)
    parents, depths, conv_counts, child_counts, leaf_counts, saved_tokens = (
        [0] * num_nodes for _ in range(6)
    )
    min_conv_ids = [np.iinfo(np.int64).max] * num_nodes
    visited = [ROOT]
    for node, ids in terminal_ids.items():
        conv_counts[node], min_conv_ids[node] = len(ids), ids[0]
    for node, parent, _ in tree.walk():
        parents[node], depths[node] = parent, depths[parent] + 1
        visited.append(node)

    # A boundary node counts as a child, and incurs its token cost, only in the first shard that contains it.
    # Only the last shard that contains it can count it as a leaf.
    left_boundary = dict(
        _iter_boundary_nodes(paths[0], terminal_nodes[0], parents, shared_before)
    )
    right_boundary = dict(
        _iter_boundary_nodes(paths[-1], terminal_nodes[-1], parents, shared_after)
    )
    for node in reversed(visited):
        leaf_counts[node] += (
            conv_counts[node] == len(terminal_ids.get(node, ()))
            and node not in right_boundary
        )
        if node != ROOT:
            parent = parents[node]
            is_new = node not in left_boundary
            saved_tokens[node] += (conv_counts[node] - is_new) * sizes[
                tree.symbols[node]
            ]
            min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
            conv_counts[parent] += conv_counts[node]
            child_counts[parent] += is_new
            leaf_counts[parent] += leaf_counts[node]
            saved_tokens[parent] += saved_tokens[node]

    boundary_hashes = left_boundary | right_boundary
    column_values = (
        min_conv_ids,
        depths,
        [None, *(min_conv_ids[node] for node in parents[1:])],
        conv_counts,
        child_counts,
        leaf_counts,
        saved_tokens,
    )
    return pa.record_batch(
        {
            **{
                name: pa.array(values, pa.int64())
                for name, values in zip(NODE_COLUMNS, column_values)
            },
            "node": pa.array(map(boundary_hashes.get, range(num_nodes)), pa.binary()),
            "parent": pa.array(
                [None, *map(boundary_hashes.get, parents[1:])], pa.binary()
            ),
            "ends": pa.array(
                [terminal_ids.get(node, ()) for node in range(num_nodes)],
                pa.list_(pa.int64()),
            ),
        }
    )


def _build_shards(
    batches: Batches, borders: Mapping[int, tuple[int, int]], shard_turns: int
) -> Batches:
    shared_before = None
    for shard, next_shard in pairwise(
        chain(slice_batches(batches, "path", shard_turns * _DIGEST_BYTES), [None])
    ):
        shared_at_start, shared_after = borders[shard["part"][0].as_py()]
        if next_shard is not None:
            shared_after = _common_prefix_turns(
                shard["path"][-1].as_py(), next_shard["path"][0].as_py()
            )
        yield _build_shard_nodes(
            shard,
            shared_at_start if shared_before is None else shared_before,
            shared_after,
        )
        shared_before = shared_after


def _hash_terminal_ids(batches: Batches) -> Batches:
    """Compute an incremental SHA-256 per node over its sorted runs of ids, without materializing the full list."""
    runs = (
        run
        for batch in batches
        for run in zip(batch["node"].to_pylist(), batch["ends"])
    )
    for node, node_runs in groupby(runs, lambda run: run[0]):
        digest = hashlib.sha256()
        for index, (_, ids) in enumerate(node_runs):
            digest.update(b"," * bool(index) + ",".join(map(str, ids.as_py())).encode())
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


@dataclass(frozen=True)
class PrefixTrie:
    """Per-shard nodes and merged boundary nodes. A node is identified by its ``conv_id`` and ``depth``."""

    pieces: DataFrame
    boundary: DataFrame

    def nodes(self, fingerprint_ends: bool = False) -> DataFrame:
        """Return one row per distinct prefix, including the empty prefix at ``depth`` 0.

        ``n_convs`` counts the conversations with that prefix, and ``conv_id`` is their smallest id. Each node has
        ``n_children`` and, except for the root, a ``parent_conv_id``. Two columns aggregate over the node's subtree,
        including the node itself: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` sums the tokens of each node's
        last turn for all but one of its conversations.

        ``fingerprint_ends`` adds ``ends_sha256``, the hash of the ascending, comma-joined ids of the conversations that
        end at the node. Hashing is sequential, so all of a node's ids are streamed through a single task.
        """
        local_nodes = self.pieces.filter("node IS NULL")
        merged_nodes = self.boundary
        if fingerprint_ends:
            runs = (
                self.pieces.filter("node IS NOT NULL AND size(ends) > 0")
                .select("node", "ends")
                .repartition("node")
            )
            sorted_runs = runs.sortWithinPartitions("node", col("ends")[0])
            hashes = map_batches(
                sorted_runs, _hash_terminal_ids, "node binary, ends_sha256 string"
            )
            merged_nodes = merged_nodes.join(hashes, "node", "left").fillna(
                hashlib.sha256().hexdigest(), ["ends_sha256"]
            )
            local_nodes = local_nodes.withColumn(
                "ends_sha256", expr("sha2(array_join(ends::array<string>, ','), 256)")
            )
        parents = broadcast_if_small(
            self.boundary.selectExpr("node AS parent", "conv_id AS merged_conv_id")
        )
        all_nodes = union_all([local_nodes, merged_nodes]).join(
            parents, "parent", "left"
        )
        all_nodes = all_nodes.withColumn(
            "parent_conv_id", coalesce("merged_conv_id", "parent_conv_id")
        )
        return all_nodes.select(*NODE_COLUMNS, *["ends_sha256"] * fingerprint_ends)

    def endings(self) -> DataFrame:
        """Return each conversation's terminal node as ``node_conv_id`` and ``depth``. Exact duplicates share a node."""
        merged_nodes = broadcast_if_small(
            self.boundary.selectExpr("node", "conv_id AS merged_conv_id")
        )
        return self.pieces.join(merged_nodes, "node", "left").selectExpr(
            "explode(ends) AS conv_id",
            "coalesce(merged_conv_id, conv_id) AS node_conv_id",
            "depth",
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    token_count_sql: str = "octet_length(text)",
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_ids`` can add conversations that have no turns. Two turns are equal if their role and full text match, with
    null treated as empty. ``token_count_sql`` is a SQL expression for a turn's size and must depend only on role and
    text. A null ``turn`` sorts first, ties are broken deterministically by content, and a duplicate row counts as an
    additional turn. Rows with a null ``conv_id`` are ignored. Empty input produces no nodes, not even a root. Other
    columns are not read. Each text is reduced to one hash regardless of length. A task holds a shard of about
    ``shard_turns`` turns, or one longer conversation, using a few hundred bytes per turn.
    """
    sorted_paths = (
        _build_conversation_paths(turns, conv_ids, token_count_sql)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    sorted_paths = checkpoint(sorted_paths.withColumn("part", spark_partition_id()))
    # Only the minimum and maximum path of each partition are collected to the driver.
    partition_bounds = sorted(
        summarise(
            sorted_paths, ["part"], {"lowest": "min(path)", "highest": "max(path)"}
        ).collect()
    )
    shared_depths = [
        _common_prefix_turns(left.highest, right.lowest)
        for left, right in pairwise(partition_bounds)
    ]
    borders = dict(
        zip(
            (bounds.part for bounds in partition_bounds),
            pairwise([_NO_NEIGHBOUR, *shared_depths, _NO_NEIGHBOUR]),
        )
    )
    build_partition = partial(_build_shards, borders=borders, shard_turns=shard_turns)
    partial_nodes = stored(
        map_batches(sorted_paths, build_partition, _PARTIAL_NODE_SCHEMA), "trie"
    )
    merge_aggs = {
        "conv_id": "min(conv_id)",
        **{name: f"sum({name})" for name in _ADDITIVE_COLUMNS},
    }
    return PrefixTrie(
        partial_nodes,
        checkpoint(
            summarise(
                partial_nodes.filter("node IS NOT NULL"),
                ["node", "parent", "depth"],
                merge_aggs,
            )
        ),
    )
