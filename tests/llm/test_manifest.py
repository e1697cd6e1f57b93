"""Test the Merkle manifest against an in-memory reference tree, using synthetic documents and modifications."""

from collections import Counter

import pytest

from cohortlens.execution import stored
from cohortlens.llm.manifest import open_manifest, write_manifest
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.plain import fold, leaf_hash, build_merkle_proofs

# With a fan-out of three, these source sizes fall just below, at and just above a full tree level.
GROUP_SIZES = {"one": 1, "": 2, "Zed": 3, "é": 4, "￮": 9, "🙂": 10}
ROWS = [
    (100 * size - n, f"Text {n}", "en", source)
    for source, size in GROUP_SIZES.items()
    for n in range(size)
] + make_edge_case_rows()


def collect_row_counts(verified_df):
    return Counter(
        (*row[:4], row.proof and tuple(row.proof) or (), *row[5:])
        for row in verified_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    output_path = str(tmp_path_factory.mktemp("manifest"))
    docs_df = with_conflicting_columns(documents(spark, ROWS)).selectExpr(
        "*", "1 AS digest", "2 AS tree"
    )
    write_manifest(docs_df, output_path, fan_out=3)
    return open_manifest(spark, output_path)


def test_proofs_match_reference_and_detect_modifications(spark, scattered, manifest):
    proofs = {}
    for row, leaf, subroot, root, proof in build_merkle_proofs(
        [document(*row) for row in ROWS], fan_out=3
    ):
        proofs.setdefault(row, (leaf, subroot, root, tuple(proof)))
    original_by_id = {row[0]: row for row in reversed(proofs)}
    modified_rows = [
        (1000, "", "en", "web"),
        (900, "text 0", "en", "￮"),
        (100, "Text 0", "en", "é"),
        (2000, "other"),
    ]
    unknown_rows = [(5, "new"), (None, "new")]

    expected = Counter(
        (row[0], *proofs[document(*row)], manifest.root, True) for row in ROWS
    )
    for row in modified_rows:
        stored_entry = proofs[original_by_id[row[0]]]
        expected[
            row[0],
            *stored_entry,
            fold(leaf_hash(document(*row)), stored_entry[-1]),
            False,
        ] += 1
    expected.update(
        (doc_id, None, None, manifest.root, (), None, False)
        for doc_id, _ in unknown_rows
    )
    input_df = with_conflicting_columns(
        documents(spark, ROWS + modified_rows + unknown_rows)
    )
    assert collect_row_counts(manifest.verify(input_df, lane_leaves=4)) == expected
    assert spark.conf.get("spark.sql.cteRecursionRowLimit", None) is None


def test_rows_skewed_to_one_leaf_are_verified_in_small_groups(
    spark, manifest, monkeypatch
):
    captured_dfs = {}
    monkeypatch.setattr(
        "cohortlens.llm.manifest.stored",
        lambda df, name: captured_dfs.setdefault(name, stored(df, name)),
    )
    proofs = build_merkle_proofs([document(*row) for row in ROWS], fan_out=3)
    input_rows = [
        ROWS[1],
        *[ROWS[0]] * 200,
        *((ROWS[0][0], f"Altered {n}") for n in range(200)),
    ]

    expected = Counter()
    for row in input_rows:
        _, leaf, subroot, root, proof = next(
            entry for entry in proofs if entry[0][0] == row[0]
        )
        computed_root = fold(leaf_hash(document(*row)), proof)
        expected[
            row[0],
            leaf,
            subroot,
            root,
            tuple(proof),
            computed_root,
            computed_root == root,
        ] += 1
    assert (
        collect_row_counts(
            manifest.verify(documents(spark, input_rows), lane_leaves=16)
        )
        == expected
    )
    assert (
        captured_dfs["climb"].groupBy("lane").count().groupBy().max("count").first()[0]
        < 4 * 16
    )


def test_stored_nodes_link_to_single_root_and_missing_documents_are_reported(
    spark, manifest
):
    nodes = {row.node: row for row in manifest.nodes().collect()}
    assert [row.digest.hex() for row in nodes.values() if row.parent is None] == [
        manifest.root
    ]
    for row in [*manifest.leaves().collect(), *nodes.values()]:
        assert (
            row.parent is None
            or nodes[row.parent].run[32 * row.slot : 32 * row.slot + 32] == row.digest
        )
    assert GROUP_SIZES.items() < {
        (row.source, row.documents) for row in manifest.sources().collect()
    }
    assert manifest.missing(documents(spark, ROWS[1:])).collect() == [
        (100, leaf_hash(document(*ROWS[0])))
    ]


@pytest.mark.parametrize("count", [0, 1, 17])
def test_single_source_subroot_equals_manifest_root(spark, tmp_path, count):
    rows = [(n, "Same text") for n in range(count)]
    docs_df = documents(spark, rows)
    reference_proofs = (
        build_merkle_proofs([document(*row) for row in rows]) if rows else []
    )
    verified_df = write_manifest(docs_df, str(tmp_path)).verify(docs_df)
    expected = Counter(
        (row[0], leaf, root, root, tuple(proof), root, True)
        for row, leaf, _, root, proof in reference_proofs
    )
    assert collect_row_counts(verified_df) == expected
