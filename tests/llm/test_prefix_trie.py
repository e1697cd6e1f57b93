"""Test the conversation trie against a reference dictionary of all prefixes. All turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm import queries, sql
from cohortlens.llm.prefix_trie import build_trie
from cohortlens.llm.tables import SCHEMAS
from cohortlens.llm.ternary_tree import ROOT, TernaryTree
from tests.llm.corpus import EDGE_CASE_TEXTS, create_dataframe, with_conflicting_columns
from tests.support import assert_same_rows

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]


def digest(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = {
        prefix: sum(other[:-1] == prefix for other in ids_by_prefix if other)
        for prefix in ids_by_prefix
    }
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        yield (
            *(
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids),
                child_counts[prefix],
            ),
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            digest(*(conv_id for conv_id in ids if conversations[conv_id] == prefix)),
        )


@given(st.sets(st.lists(st.integers(0, 4), max_size=5).map(tuple)))
def test_tree_has_one_node_per_prefix(sequences):
    tree, prefixes = TernaryTree(), {ROOT: ()}
    terminal_nodes = tree.insert_sorted(sorted(sequences))
    for node, parent, _ in tree.walk():
        prefixes[node] = (*prefixes[parent], tree.symbols[node])
    assert sorted(prefixes.values()) == sorted(
        {(), *(seq[: n + 1] for seq in sequences for n in range(len(seq)))}
    )
    assert [prefixes[node] for node in terminal_nodes] == sorted(sequences)


def test_tree_is_balanced_and_handles_long_sequences_without_recursion():
    tree = TernaryTree()
    tree.insert_sorted([[n // 64, n % 64] for n in range(4094)] + [[64] * 50_000])
    assert max(sibling_hops for *_, sibling_hops in tree.walk()) <= 11


@pytest.mark.parametrize("shard_turns", [1, 25, 50_000])
def test_nodes_match_reference_for_any_shard_size(spark, scattered, shard_turns):
    rng = random.Random(5)
    turn_pool = [
        ("user", "hi"),
        ("user", "héllo"),
        ("bot", "hi"),
        ("", ""),
        ("use", "rhi"),
    ]
    conversations = {
        conv_id: tuple(
            turn_pool[:2]
            if conv_id % 3 == 0
            else rng.choices(turn_pool, [9, 5, 2, 1, 1], k=rng.randrange(6))
        )
        for conv_id in rng.sample(range(-50, 1200), 300)
    }
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids = create_dataframe(spark, zip(conversations), "conv_id bigint")
    trie = build_trie(
        create_dataframe(spark, rows, CONVERSATIONS_SCHEMA),
        ids,
        shard_turns=shard_turns,
    )
    assert sorted(trie.nodes(fingerprint_ends=True).collect()) == sorted(
        reference_trie_nodes(conversations)
    )
    assert trie.boundary.count() >= 3

    def min_id_with_prefix(prefix):
        return min(
            conv_id
            for conv_id, other in conversations.items()
            if other[: len(prefix)] == prefix
        )

    expected = [
        (conv_id, min_id_with_prefix(turns), len(turns))
        for conv_id, turns in conversations.items()
    ]
    assert sorted(trie.endings().collect()) == sorted(expected)


def test_edge_case_rows_produce_expected_nodes(spark):
    long_text, max_id = EDGE_CASE_TEXTS[-1], 2**63 - 1
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (max_id, 5, "", ""),
        (max_id, 9, "user", long_text),
    ]
    rows += [
        (3, 0, "a", "x"),
        (3, 0, "b", "y"),
        (4, 7, "b", "y"),
        (4, 7, "a", "x"),
        (5, 0, "c", "z"),
        (5, 0, "c", "z"),
    ]
    turns_df = with_conflicting_columns(
        create_dataframe(
            spark, [*rows, (None, 0, "user", "lost")], CONVERSATIONS_SCHEMA
        )
    ).selectExpr("*", "1 AS path")
    text_bytes = len(long_text.encode())
    assert sorted(build_trie(turns_df).nodes().collect()) == [
        (1, 0, None, 5, 3, 3, text_bytes + 2),
        *[(1, 1, 1, 2, 1, 1, text_bytes), (1, 2, 1, 2, 0, 1, text_bytes)],
        *[(3, 1, 1, 2, 1, 1, 2), (3, 2, 3, 2, 0, 1, 1)],
        *[(5, 1, 1, 1, 1, 1, 0), (5, 2, 5, 1, 0, 1, 0)],
    ]


def test_empty_conversations_produce_root_only_trie(spark):
    trie = build_trie(
        create_dataframe(spark, [], CONVERSATIONS_SCHEMA),
        create_dataframe(spark, [[10], [9], [9]], "conv_id bigint"),
        shard_turns=1,
    )
    assert trie.nodes(fingerprint_ends=True).collect() == [
        (9, 0, None, 2, 0, 1, 0, digest(9, 10))
    ]


def test_sample_conversation_prefixes_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW conversations AS FROM '{sample_tables}/conversations.parquet'"
        )
        expected = connection.sql(sql.CONVERSATION_PREFIXES).to_arrow_table()
    assert_same_rows(queries.conversation_prefixes(spark, sample_tables), expected)
