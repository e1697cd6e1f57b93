"""Merkle tree manifest for a corpus, with a single root hash and a short inclusion proof for each document.

Each source's leaves are sorted by id and hashed in groups of sixteen until one subroot remains. The subroots are then
hashed the same way up to the root. Internal hashes are SHA-256 over lowercase hex digests. Each level is one
aggregation of the level below, so no group exceeds the fan-out, and is stored as node rows with parent pointers.

Verification uses a recursive CTE to follow the parent pointers from each leaf, hashing the document's current digest
with its siblings. Sibling leaves share their path to the root, so only one of them (``is_scribe``) accumulates it.
To avoid join skew near the root, leaves are bucketed into ranges (``lane``) and each node is replicated to every lane
below it. Any number of input rows may match one leaf, so lanes with more rows than the lane size are also salted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, first, lit, row_number

from cohortlens.execution import (
    broadcast_if_small,
    default_settings,
    checkpoint,
    stored,
)
from cohortlens.functions.literals import quoted
from cohortlens.operators.ranking import first_per_group, number_rows
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import join_summary, summarise
from cohortlens.sources.commits import CommitLog
from cohortlens.sources.filesystem import Location

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
LEAVES_PER_LANE = 4096

# Offset between salt buckets, large enough that a salted lane id cannot collide with another lane.
_SALT_STRIDE = 2**32

_DIGEST_BYTES = 32
_SUMMARY_FILE = "_manifest.json"

# Id of the top-level tree built over the subroots. Per-source trees are numbered from 0.
_TOP = -1


def _hex(digests: str) -> str:
    return f"lower(hex({digests}))"


def _hash(digests: str) -> str:
    return f"unhex(sha2({_hex(digests)}, 256))"


_MERKLE_PATH_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT doc_id, tree, lane, is_scribe, parent AS first_parent, slot AS first_slot, parent, slot, claimed AS folded,
        array()::array<struct<slot int, run binary>> AS trail
    FROM {{claims}}
    UNION ALL
    SELECT doc_id, tree, climb.lane, is_scribe, first_parent, first_slot, above.parent, above.slot,
        {_hash(f"overlay(above.run, folded, climb.slot * {_DIGEST_BYTES} + 1)")},
        IF(is_scribe, trail || array(struct(climb.slot, above.run)), trail)
    FROM climb JOIN {{nodes}} AS above ON above.node = climb.parent AND above.lane = climb.lane
)
SELECT * FROM climb WHERE parent IS NULL
"""


def _leaf_hash(fields: Sequence[str]) -> str:
    """Return SQL that hashes a row, encoding each field as ``<byte length>:<text>``, or ``-`` if it is null."""
    string_exprs = (f"string({quoted(name)})" for name in fields)
    encoded_exprs = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"unhex(sha2(concat({', '.join(encoded_exprs)}), 256))"


def _tree_height(width: int, fan_out: int) -> int:
    """Return the number of levels needed to reduce ``width`` nodes to a single root."""
    return next(height for height in range(64) if fan_out**height >= width)


def _linked(nodes: DataFrame, num_trees: int, fan_out: int) -> DataFrame:
    """Add the ``parent`` and sibling index (``slot``) of each ``node`` in a level of ``width`` nodes.

    A subroot becomes a leaf of the top-level tree, indexed by its source's tree id. Only the root has no parent.
    """
    own_position = "struct(node.tree, node.level, node.index, width)"
    top_position = f"struct({_TOP}L AS tree, 0 AS level, node.tree AS index, {num_trees}L AS width)"
    parent = f"struct(place.tree, place.level + 1 AS level, place.index DIV {fan_out} AS index)"
    flagged = nodes.selectExpr("*", f"width = 1 AND node.tree != {_TOP} AS is_subroot")
    return flagged.selectExpr(
        "*", f"IF(is_subroot, {top_position}, {own_position}) AS place"
    ).selectExpr(
        "* EXCEPT (place, width)",
        f"IF(place.width > 1, {parent}, NULL) AS parent",
        f"int(place.index % {fan_out}) AS slot",
        f"(place.width - 1) DIV {fan_out} + 1 AS parent_width",
    )


def _build_parent_level(children: DataFrame) -> DataFrame:
    """Aggregate ``children`` into parent nodes, each with its concatenated child digests (``run``) and leaf range."""
    aggregations = {
        "run": "unhex(array_join(sort_array(collect_list(struct(slot, hex(digest) AS text))).text, ''))",
        "first_leaf": "min(first_leaf)",
        "last_leaf": "max(last_leaf)",
    }
    grouped = summarise(children, ["parent", "parent_width"], aggregations)
    return grouped.selectExpr(
        "parent AS node",
        "parent_width AS width",
        *aggregations,
        f"{_hash('run')} AS digest",
    )


def _salt_skewed_lanes(
    claims: DataFrame, nodes: DataFrame, lane_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the file-backed ``claims`` of each skewed lane and replicate its ``nodes`` to every salt bucket."""
    salt_counts = summarise(
        claims, ["lane"], {"tracks": f"ceil(count(*) / {lane_leaves})"}
    )
    skewed_lanes = checkpoint(salt_counts.filter("tracks > 1"))
    if skewed_lanes.isEmpty():
        return claims, nodes
    skewed_lanes = broadcast_if_small(skewed_lanes)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            df.join(skewed_lanes, "lane", "left")
            .fillna(1, ["tracks"])
            .selectExpr("*", f"{salt_expr} AS track")
        )
        return salted.selectExpr(
            "* EXCEPT (lane, tracks, track)", f"lane + track * {_SALT_STRIDE} AS lane"
        )

    hashed_claims = claims.selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS draw"
    )
    return add_salt(hashed_claims, "pmod(draw, tracks)"), add_salt(
        nodes, "explode(sequence(0, tracks - 1))"
    )


class Manifest:
    """A persisted manifest. ``root`` is the hex root hash, or None if there are no documents."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        summary = json.loads(Location(spark, f"{folder}/{_SUMMARY_FILE}").read())
        self.root = summary["root"]
        self._fields = summary["fields"]
        self._levels = summary["levels"]

    def leaves(self) -> DataFrame:
        """Return one row per document with its ``doc_id``, binary ``digest``, ``node``, ``parent`` and ``slot``."""
        return self._spark.read.parquet(f"{self._folder}/leaves")

    def nodes(self) -> DataFrame:
        """Return the internal nodes with their ``digest``, child digests (``run``), ``parent`` and ``slot``."""
        return self._spark.read.parquet(
            *(f"{self._folder}/{level}" for level in self._levels)
        )

    def sources(self) -> DataFrame:
        """Return one row per ``source`` with its ``tree`` id, ``documents`` count and hex ``subroot``."""
        return self._spark.read.parquet(f"{self._folder}/sources")

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` hash of manifest documents that are missing or modified in ``docs``."""
        digests = docs.selectExpr(f"{_leaf_hash(self._fields)} AS digest").distinct()
        return (
            self.leaves()
            .join(digests, "digest", "left_anti")
            .selectExpr("doc_id", f"{_hex('digest')} AS leaf")
        )

    def _claims(self, docs: DataFrame, lane_leaves: int) -> DataFrame:
        """Hash each row (``claimed``) and match it to the first leaf with that digest, falling back to ``doc_id``."""
        position = (
            f"struct(node.tree, first_leaf DIV {lane_leaves} AS lane, parent, slot)"
        )
        claims = docs.selectExpr("doc_id", f"{_leaf_hash(self._fields)} AS digest")
        leaves = self.leaves()
        for key in ("digest", "doc_id"):
            leaf_lookup = first_per_group(leaves, [key], ["first_leaf"]).selectExpr(
                key, f"{position} AS by_{key}"
            )
            claims = join_summary(claims, leaf_lookup, [key], "left")
        resolved = claims.selectExpr(
            "doc_id", "digest AS claimed", "coalesce(by_digest, by_doc_id) AS place"
        )
        return stored(resolved.select("doc_id", "claimed", "place.*"), "claims")

    def _climb(self, claims: DataFrame, lane_leaves: int) -> DataFrame:
        """Return each claim's recomputed root (``folded``) and the Merkle path (``trail``) shared with its siblings."""
        lanes = f"explode(sequence(first_leaf DIV {lane_leaves}, last_leaf DIV {lane_leaves})) AS lane"
        claims, nodes = _salt_skewed_lanes(
            claims,
            self.nodes().selectExpr("node", "run", "parent", "slot", lanes),
            lane_leaves,
        )
        sibling_rank = row_number().over(
            Window.partitionBy("parent", "lane").orderBy("slot")
        )
        flagged_claims = claims.withColumn("is_scribe", sibling_rank == 1)
        # Spark limits recursive CTEs to a million rows by default. This one terminates at the root, so lift the limit.
        with default_settings(self._spark, {"spark.sql.cteRecursionRowLimit": "-1"}):
            paths = stored(
                self._spark.sql(_MERKLE_PATH_SQL, claims=flagged_claims, nodes=nodes),
                "climb",
            )
        sibling_window = Window.partitionBy("first_parent", "lane").orderBy(
            desc("is_scribe")
        )
        return paths.withColumn("trail", first("trail").over(sibling_window))

    def verify(self, docs: DataFrame, lane_leaves: int = LEAVES_PER_LANE) -> DataFrame:
        """Return an inclusion proof and a ``verified`` flag for each row of ``docs``, any subset of the corpus.

        ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. The proof lists, from leaf to root, the
        sibling hex digests ``before`` and ``after`` each node on the path. ``folded_root`` is the root recomputed from
        the proof and the row's current contents. For rows with an unknown id, or modified rows without an id, all of
        these are null except ``root``. Duplicate rows all get the proof of the first occurrence and are spread across
        tasks as needed. Only the hashed columns are read.
        """
        claims = self._claims(docs, lane_leaves)
        root = lit(self.root).cast("string")
        offset = f"IF(height = 0, first_slot, step.slot) * {_DIGEST_BYTES}"
        proof = f"""transform(trail, (step, height) -> named_struct(
            'before', {_hex(f"substr(step.run, 1, {offset})")},
            'after', {_hex(f"substr(step.run, {offset} + {_DIGEST_BYTES + 1})")}))"""
        leaf = _hex(
            f"substr(get(trail, 0).run, first_slot * {_DIGEST_BYTES} + 1, {_DIGEST_BYTES})"
        )
        subroots = broadcast_if_small(self.sources().select("tree", "subroot"))
        proofs = (
            self._climb(claims.filter("tree IS NOT NULL"), lane_leaves)
            .join(subroots, "tree")
            .selectExpr(
                *("doc_id", f"coalesce({leaf}, subroot) AS leaf", "subroot"),
                *(f"{proof} AS proof", f"{_hex('folded')} AS folded"),
            )
        )
        return union_all(
            [proofs, claims.filter("tree IS NULL").select("doc_id")]
        ).select(
            *(
                "doc_id",
                "leaf",
                "subroot",
                root.alias("root"),
                "proof",
                col("folded").alias("folded_root"),
            ),
            coalesce(col("folded") == root, lit(False)).alias("verified"),
        )


def write_manifest(
    docs: DataFrame, output: str, fields: Sequence[str] = FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Write the manifest of ``docs`` as a new commit under ``output``. The text is read once and never shuffled.

    Every row becomes a leaf, including duplicates. The leaf hash covers all ``fields`` without truncation and
    distinguishes null from empty. Sources are sorted bytewise and leaves by ``doc_id``, both nulls first, with the
    hash as a tiebreaker. A single leaf is its own subroot, a single subroot is the root, and empty input has no root.
    """
    if fan_out < 2:
        raise ValueError("A run must have room for at least two nodes.")
    spark = docs.sparkSession
    hashed = checkpoint(
        docs.selectExpr(
            "doc_id", "struct(source) AS origin", f"{_leaf_hash(fields)} AS digest"
        )
    )
    numbered = number_rows(
        hashed, ["origin.source", "doc_id", "digest"], name="first_leaf", start=0
    )
    source_sizes = checkpoint(
        summarise(
            numbered, ["origin"], {"start": "min(first_leaf)", "width": "count(*)"}
        )
    )
    sources = number_rows(source_sizes, ["origin.source"], name="tree", start=0)
    num_trees, max_width = sources.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()

    with CommitLog(spark, output).commit() as commit:
        written: dict[str, DataFrame] = {}

        def write_level(name: str, nodes: DataFrame) -> DataFrame:
            (linked := _linked(nodes, num_trees, fan_out)).write.parquet(
                f"{commit.folder}/{name}"
            )
            return written.setdefault(
                name,
                spark.read.schema(linked.schema).parquet(f"{commit.folder}/{name}"),
            )

        node = "struct(tree, 0 AS level, first_leaf - start AS index) AS node"
        joined = numbered.join(broadcast_if_small(sources), "origin")
        leaves = joined.selectExpr(
            node, "width", "first_leaf", "first_leaf AS last_leaf", "doc_id", "digest"
        )
        level = write_level("leaves", leaves)
        for height in range(1, _tree_height(max_width, fan_out) + 1):
            level = write_level(
                f"nodes/source-{height}",
                _build_parent_level(level.filter("NOT is_subroot")),
            )
        level = subroots = union_all(written.values()).filter("is_subroot")
        for height in range(1, max(_tree_height(num_trees, fan_out), 1) + 1):
            level = write_level(
                f"nodes/top-{height}",
                _build_parent_level(level.filter("parent IS NOT NULL")),
            )

        source_roots = sources.join(
            subroots.selectExpr("node.tree", f"{_hex('digest')} AS subroot"), "tree"
        )
        source_roots = source_roots.selectExpr(
            "origin.source", "tree", "width AS documents", "subroot"
        )
        source_roots.write.parquet(f"{commit.folder}/sources")
        root = (
            (level if num_trees > 1 else subroots)
            .selectExpr(_hex("max(digest)"))
            .first()[0]
        )
        summary = {"root": root, "fields": list(fields), "levels": list(written)[1:]}
        Location(spark, f"{commit.folder}/{_SUMMARY_FILE}").create(json.dumps(summary))
    return Manifest(spark, commit.folder)


def open_manifest(spark: SparkSession, output: str) -> Manifest:
    """Open the latest committed manifest under ``output``."""
    latest = CommitLog(spark, output).latest()
    if latest is None:
        raise FileNotFoundError(f"No complete manifest under {output}.")
    return Manifest(spark, latest.folder)
