"""Near-duplicate vector detection using a random-projection forest, cosine similarity and connected components.

Candidate pairs are never written out. Each pair is counted in the first leaf it shares, and a leaf emits only
per-vector edge counts and a spanning forest. Three exact optimizations handle large groups of duplicates:

- Identical vectors, identified by a 128-bit digest, are deduplicated into a single weighted node.
- Vectors within half the threshold angle of the same pivot form a clique, so they need no pairwise comparison.
  Pivots come from a bounded sample, which finds every such group that holds a significant share of the rows.
- An oversized branch is split into stripes of bounded size, and each pair of stripes is compared in its own tile.

Vectors are shuffled as quantized codes with 16 bits per component, whose cosines have a known error bound. Vectors
in a pair within that bound of the threshold are flagged as borderline (the ``doubted`` column). Only these go through
the same forest again, unquantized, and their borderline pairs are resolved in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, greatest, least

from cohortlens.execution import broadcast_if_small, checkpoint, ensure_parallelism
from cohortlens.llm.batches import Batches, map_batches
from cohortlens.llm.components import connected_components, spanning_forest
from cohortlens.llm.projection_forest import (
    QUANTIZATION_SCALE,
    ROUTING_BATCH_SIZE,
    ProjectionForest,
    ForestSettings,
)
from cohortlens.llm.rows import bounded_sample
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import join_summary, summarise

# Number of vectors sampled to choose the pivots and tree depth. These affect the cost, but never the recall.
SAMPLE_SIZE = 2048

# Every trunk shuffles all vectors. Each pass is checkpointed before the next so its shuffle files can be cleaned up.
TRUNKS_PER_PASS = 4

_MIN_SAMPLED_CLIQUE = 4
_NO_CLIQUE = -1
_BRANCH_KEY = ["dimensions", "branch"]
_BLOCK_ROWS, _BLOCK_COLUMNS = 512, 4096
_EDGE_COUNT_SCHEMA = "node bigint, root bigint, gained bigint, doubted boolean"
_VALID_EMBEDDING_SQL = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
_DIGEST_SQL = (
    "struct(xxhash64(embedding) AS high, xxhash64(size(embedding), embedding) AS low)"
)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``digest`` (null if invalid) and the distinct vectors with minimum id (``node``) and ``weight``.

    Ids are grouped and joined by digest alone, so the vectors are shuffled once, with only one copy from each task.
    """
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", f"{_DIGEST_SQL} AS digest"
    )
    valid_digest_sql = (
        f"IF(vec_id IS NOT NULL AND {_VALID_EMBEDDING_SQL}, digest, NULL)"
    )
    id_digests = checkpoint(
        summarise(hashed, ["vec_id"], {"digest": f"min({valid_digest_sql})"})
    )
    nodes = summarise(
        id_digests.dropna(), ["digest"], {"node": "min(vec_id)", "weight": "count(*)"}
    )
    return id_digests, checkpoint(
        hashed.drop("vec_id").dropDuplicates(["digest"]).join(nodes, "digest")
    )


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimensionality in double precision without overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(unit_vectors: np.ndarray) -> list[bytes]:
    return [
        code.tobytes()
        for code in np.rint(QUANTIZATION_SCALE * unit_vectors).astype("<i2")
    ]


def _dequantize(codes: list[bytes]) -> np.ndarray:
    """Decode quantized unit vectors. Their dot products are exact in double precision, so match on every machine."""
    return (
        np.frombuffer(b"".join(codes), "<i2").reshape(len(codes), -1)
        / QUANTIZATION_SCALE
    )


def _cosine_error_bound(dimensions: int) -> float:
    """Return the maximum cosine error for two codes, given that each component is off by at most half a step."""
    max_l2_error = math.sqrt(dimensions) / (2 * QUANTIZATION_SCALE)
    return 2 * max_l2_error + max_l2_error**2 + 1e-9


def _batch_by_dimensions(
    batches: Iterable[pa.RecordBatch], size: int = ROUTING_BATCH_SIZE
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of at most ``size`` rows of equal dimensionality, along with their unit vectors."""
    for chunk in (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        lengths = chunk["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = chunk.filter(lengths == length)
            yield rows, _l2_normalize(rows["embedding"])


def _sample_unit_vectors(distinct_vectors: DataFrame, size: int) -> list[np.ndarray]:
    """Sample at most ``size`` unit vectors and return one matrix per dimensionality."""
    sample = bounded_sample(distinct_vectors, "node", size).toArrow().combine_chunks()
    return [
        unit_vectors
        for _, unit_vectors in _batch_by_dimensions(sample.to_batches(), max(size, 1))
    ]


def _cosines_below_threshold(sample: list[np.ndarray], threshold: float) -> np.ndarray:
    cosines = np.concatenate(
        [
            [],
            *(
                (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)]
                for vectors in sample
            ),
        ]
    )
    return cosines[cosines < threshold]


def _select_pivots(
    sample: list[np.ndarray], min_cosine: float
) -> dict[int, np.ndarray]:
    """Return the normalized centroids of the sample's dense clusters, largest first, keyed by dimensionality."""
    pivots = {}
    for unit_vectors in sample:
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        centroids = []
        degrees = adjacency.sum(axis=1)
        while degrees.max() >= _MIN_SAMPLED_CLIQUE:
            members = adjacency[degrees.argmax()].copy()
            centroids.append(unit_vectors[members].sum(axis=0))
            degrees -= adjacency[:, members].sum(axis=1)
            adjacency[:, members] = False
        if centroids:
            pivots[unit_vectors.shape[1]] = np.array(centroids) / np.linalg.norm(
                centroids, axis=1, keepdims=True
            )
    return pivots


def _assign_cliques(
    distinct_vectors: DataFrame, threshold: float, sample: list[np.ndarray]
) -> DataFrame:
    """Add each vector's ``dimensions`` and its ``clique``: the first pivot within half the threshold angle, if any."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    pivots = _select_pivots(sample, min_cosine)

    def assign(batches: Batches) -> Batches:
        for rows, unit_vectors in _batch_by_dimensions(batches):
            clique = np.full(len(unit_vectors), _NO_CLIQUE)
            if unit_vectors.shape[1] in pivots:
                near_pivot = (
                    unit_vectors @ pivots[unit_vectors.shape[1]].T >= min_cosine
                )
                clique = np.where(
                    near_pivot.any(axis=1), near_pivot.argmax(axis=1), clique
                )
            yield rows.append_column("clique", pa.array(clique))

    schema = distinct_vectors.selectExpr("*", "bigint(NULL) AS clique").schema
    return map_batches(distinct_vectors, assign, schema).withColumn(
        "dimensions", F.size("embedding")
    )


def _route_to_branches(
    points: DataFrame,
    forest: ProjectionForest,
    trunks: Iterable[int],
    columns: list[str],
) -> DataFrame:
    """Return each vector's ``columns``, which may include its ``code``, once per ``branch`` it is routed to."""

    def route(batches: Batches) -> Batches:
        for rows, unit_vectors in _batch_by_dimensions(batches):
            if "code" in columns:
                rows = rows.append_column("code", pa.array(_encode(unit_vectors)))
            for trunk in trunks:
                row_indices, branches = forest.branches(unit_vectors, trunk)
                yield rows.select(columns).take(row_indices).append_column(
                    "branch", pa.array(branches)
                )

    schema = (
        points.selectExpr("*", "binary(NULL) AS code")
        .selectExpr(*columns, "bigint(NULL) AS branch")
        .schema
    )
    return map_batches(points, route, schema)


def _assign_tiles(
    points: DataFrame,
    forest: ProjectionForest,
    trunks: Iterable[int],
    branch_size: int,
    whole: bool = False,
) -> DataFrame:
    """Replicate each vector to its tiles (pairs of stripes ``low`` and ``high``) in each of its branches.

    Rows carry the unquantized embedding if ``whole`` is set, and the quantized code otherwise. A branch is normally
    one stripe. In an oversized branch each clique gets its own stripes, which need not be compared with each other.
    """
    columns = [*points.drop("embedding").columns, "embedding" if whole else "code"]
    branch_window = Window.partitionBy(*_BRANCH_KEY)
    num_stripes = ceil(col("count") / branch_size)
    sizes = (
        _route_to_branches(points, forest, trunks, ["dimensions", "clique"])
        .groupBy(*_BRANCH_KEY, "clique")
        .count()
    )
    stripe_layout = sizes.select(
        *_BRANCH_KEY,
        "clique",
        F.sum("count").over(branch_window).alias("rows"),
        num_stripes.alias("stripes"),
        (F.sum(num_stripes).over(branch_window.orderBy("clique")) - num_stripes).alias(
            "earlier"
        ),
        F.sum(num_stripes).over(branch_window).alias("all_stripes"),
    )
    oversized_branches = broadcast_if_small(
        checkpoint(stripe_layout.filter(col("rows") > 2 * branch_size))
    )
    return (
        _route_to_branches(points, forest, trunks, columns)
        .join(oversized_branches, [*_BRANCH_KEY, "clique"], "left")
        .withColumn("skipped", expr(f"IF(clique = {_NO_CLIQUE}, 0, stripes)"))
        .fillna({"stripes": 1, "earlier": 0, "all_stripes": 1, "skipped": 0})
        .filter("all_stripes > skipped")
        .withColumn("stripe", expr("earlier + pmod(xxhash64(node), stripes)"))
        .withColumn("other", expr("explode(sequence(0, all_stripes - skipped - 1))"))
        .withColumn("other", expr("IF(other < earlier, other, other + skipped)"))
        .withColumns(
            {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
        )
        .select(*columns, "branch", "stripe", "low", "high")
    )


def _iter_pair_blocks(
    lower: np.ndarray, upper: np.ndarray, clique: np.ndarray, one_stripe: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a leaf's pairs in bounded blocks, skipping most intra-clique pairs. Indices must be sorted by clique."""
    for row_start in range(0, len(lower), _BLOCK_ROWS):
        rows = lower[row_start : row_start + _BLOCK_ROWS]
        cols = upper[row_start if one_stripe else 0 :]
        if clique[rows[0]] == clique[rows[-1]] != _NO_CLIQUE:
            cols = cols[clique[cols] != clique[rows[0]]]
        for col_start in range(0, len(cols), _BLOCK_COLUMNS):
            yield rows, cols[col_start : col_start + _BLOCK_COLUMNS]


def _compare_tile(
    tile: pa.Table, forest: ProjectionForest, threshold: float, whole: bool
) -> pa.Table:
    """Compare a tile's vectors within each leaf and return their weighted edge counts, roots and borderline flags.

    Quantized codes yield the edges that are certain. With ``whole``, unquantized vectors resolve the borderline pairs.
    """
    tile = tile.sort_by("clique")
    node, weight, clique, stripe = (
        tile[name].to_numpy() for name in ("node", "weight", "clique", "stripe")
    )
    dimensions, branch, low, high = (
        tile[name][0].as_py() for name in (*_BRANCH_KEY, "low", "high")
    )
    vectors = (
        np.concatenate([chunk for _, chunk in _batch_by_dimensions(tile.to_batches())])
        if whole
        else None
    )
    quantized = _dequantize(_encode(vectors) if whole else tile["code"].to_pylist())
    error = _cosine_error_bound(dimensions)
    edge_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    borderline = np.zeros(len(tile), bool)
    for leaf, members in forest.leaves_of(branch, quantized):
        lower = members[stripe[members] == low]
        upper = members[stripe[members] == high]
        for rows, cols in _iter_pair_blocks(lower, upper, clique, low == high):
            approx_cosines = (quantized[rows] @ quantized[cols].T).ravel()
            candidates = np.flatnonzero(approx_cosines >= threshold - error)
            left, right = pairs = np.stack(
                [rows[candidates // len(cols)], cols[candidates % len(cols)]]
            )
            non_clique = (clique[left] != clique[right]) | (clique[left] == _NO_CLIQUE)
            eligible = non_clique & ((left < right) | (low != high))
            certain = approx_cosines[candidates] >= threshold + error
            borderline[pairs[:, eligible & ~certain]] = True
            is_edge = (
                ~certain
                & ((vectors[rows] @ vectors[cols].T).flat[candidates] >= threshold)
                if whole
                else certain
            )
            pairs = forest.meet_first_in(leaf, quantized, pairs[:, eligible & is_edge])
            if pairs.size:
                np.add.at(edge_counts, pairs, weight[pairs[::-1]])
                old_roots, new_roots = spanning_forest(*roots[pairs])
                roots[old_roots] = new_roots
                roots = roots[roots]
    results = pa.table(
        {
            "node": node,
            "root": node[roots],
            "gained": edge_counts,
            "doubted": borderline,
        }
    )
    return results.filter((edge_counts > 0) | borderline)


def _find_forest_edges(
    points: DataFrame, forest: ProjectionForest, threshold: float, branch_size: int
) -> DataFrame:
    """Find edges outside cliques using quantized codes, then recheck borderline vectors at full precision."""

    def search(vectors: DataFrame, whole: bool) -> list[DataFrame]:
        def compare(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, forest, threshold, whole)

        pass_results = []
        for trunks in batched(range(forest.trunks), TRUNKS_PER_PASS):
            tiles = _assign_tiles(vectors, forest, trunks, branch_size, whole).groupBy(
                *_BRANCH_KEY, "low", "high"
            )
            pass_results.append(
                checkpoint(tiles.applyInArrow(compare, _EDGE_COUNT_SCHEMA))
            )
        return pass_results

    edge_counts = search(points, whole=False)
    borderline_nodes = checkpoint(
        union_all(edge_counts).filter("doubted").select("node").distinct()
    )
    if not borderline_nodes.isEmpty():
        edge_counts += search(
            checkpoint(
                points.join(broadcast_if_small(borderline_nodes), "node", "semi")
            ),
            whole=True,
        )
    return union_all(edge_counts).drop("doubted")


def _find_clique_edges(points: DataFrame) -> DataFrame:
    """Count the edges inside cliques. There are fewer cliques than sampled rows, so their totals are broadcast."""
    members = points.filter(col("clique") != _NO_CLIQUE)
    clique_key = ["dimensions", "clique"]
    cliques = summarise(
        members, clique_key, {"root": "min(node)", "total": "sum(weight)"}
    )
    return members.join(broadcast(cliques), clique_key).selectExpr(
        "node", "root", "total - weight AS gained"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: ForestSettings = ForestSettings(),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``n_links`` (edge count), ``component_id`` (the smallest reachable id) and ``kept`` for each ``vec_id``.

    An edge requires a double-precision cosine similarity of at least ``threshold`` between two ``embedding`` values.
    There are no false positives, and each true edge is found with probability at least ``settings.recall``. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no edges. Vectors of different lengths
    never match.

    Rows that share an id are deduplicated to the vector with the smallest digest. Rows with a null id collapse into
    one row that has no edges or component and is not kept. Empty input returns no rows, and other columns are ignored.
    Vectors may have any length; a task holds at most about two branches of them, plus two thousand random directions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    id_digests, distinct_vectors = _deduplicate_vectors(vectors)
    sample = _sample_unit_vectors(distinct_vectors, sample_size)
    points = checkpoint(
        _assign_cliques(
            ensure_parallelism(distinct_vectors.drop("digest")), threshold, sample
        )
    )
    row_count, dimensions = points.selectExpr(
        "count(*)", "coalesce(max(dimensions), 1)"
    ).first()
    forest = ProjectionForest.sized_for(
        row_count,
        threshold,
        settings,
        _cosines_below_threshold(sample, threshold),
        dimensions,
    )
    edge_counts = _find_clique_edges(points).union(
        _find_forest_edges(points, forest, threshold, settings.branch_size(dimensions))
    )
    roots = connected_components(edge_counts.filter("node != root"))
    edge_totals = summarise(edge_counts, ["node"], {"gained": "sum(gained)"})
    node_results = distinct_vectors.join(edge_totals, "node", "left").join(
        roots, "node", "left"
    )
    return (
        join_summary(id_digests, node_results, ["digest"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(weight - 1, 0) + coalesce(gained, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )
