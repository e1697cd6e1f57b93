"""Allow or block URLs by host and path rules, using a sort-merge range join.

With domain labels reversed, a host and all its subdomains share a prefix: ``com.example.``. All keys with a given
prefix form an interval in sort order, and any two such intervals are nested or disjoint. Rules and URLs are therefore
sorted together, and a single sweep with a stack of open intervals finds every rule that matches each URL.

A rule covers a host interval and a path interval, so there are two sweeps: the first finds the rule hosts that match
a URL, and the second finds the longest matching rule path for each host. URLs with no matching host skip the second
sweep. Neither side is ever broadcast.
"""

from __future__ import annotations

import string
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    spark_partition_id,
    translate,
    when,
)

from cohortlens.execution import checkpoint
from cohortlens.llm.batches import Batches, map_batches
from cohortlens.operators.rollup import summarise

VERDICTS = ("allow", "block")

# Open intervals as [prefix, label] pairs, outermost first.
Stack = list[list[str]]


def _advance_stack(stack: Stack, key: str, label: str | None) -> None:
    """Pop intervals that end before ``key``, then push a new interval if ``label`` is not None."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()
    if label is not None:
        stack.append([key, label])


def _find_open_intervals(batches: Batches) -> Batches:
    stack, partition_id = [], None
    for batch in filter(len, batches):
        partition_id = batch["slice"][:1]
        for key, label in zip(batch["key"].to_pylist(), batch["label"].to_pylist()):
            _advance_stack(stack, key, label)
    if stack:
        yield pa.record_batch({"slice": partition_id, "stack": [stack]})


def _collect_boundary_stacks(intervals: DataFrame) -> tuple[list[int], list[Stack]]:
    """Return the ids of partitions containing intervals, and the stack before each one and after the last.

    Collects one stack per partition to the driver.
    """
    partition_ids, stacks = [], [[]]
    open_intervals = map_batches(
        intervals, _find_open_intervals, "slice int, stack array<array<string>>"
    )
    for partition_id, partition_stack in sorted(open_intervals.collect()):
        partition_ids.append(partition_id)
        stacks.append(list(stacks[-1]))
        for key, label in partition_stack:
            _advance_stack(stacks[-1], key, label)
    return partition_ids, stacks


def prefix_join(points: DataFrame, intervals: DataFrame, salt_column: str) -> DataFrame:
    """Replace each point's ``key`` with the ``labels`` of the ``intervals`` whose ``key`` prefixes it, shortest first.

    Keys and labels must be non-null strings. Rows are range-partitioned evenly, and ``salt_column`` spreads a hot key
    across partitions. Each partition's sweep starts with the intervals left open by the preceding partitions.
    """
    sort_keys = ["key", col("label").isNull(), salt_column]
    merged = points.unionByName(
        intervals.select("key", "label"), allowMissingColumns=True
    )
    merged = merged.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    merged = checkpoint(merged.withColumn("slice", spark_partition_id()))
    partition_ids, stacks = _collect_boundary_stacks(
        merged.select("slice", "key", "label").dropna()
    )
    point_columns = points.drop("key").columns

    def sweep(batches: Batches) -> Batches:
        stack = None
        for batch in filter(len, batches):
            if stack is None:
                stack = list(
                    stacks[bisect_left(partition_ids, batch["slice"][0].as_py())]
                )
            matched_labels = []
            for key, label in zip(batch["key"].to_pylist(), batch["label"].to_pylist()):
                _advance_stack(stack, key, label)
                if label is None:
                    matched_labels.append([open_label for _, open_label in stack])
            point_rows = batch.select(point_columns).filter(batch["label"].is_null())
            yield point_rows.append_column(
                "labels", pa.array(matched_labels, pa.list_(pa.string()))
            )

    return map_batches(
        merged,
        sweep,
        merged.select(*point_columns, array("label").alias("labels")).schema,
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key() -> Column:
    return expr("array_join(reverse(split(host, '[.]')), '.') || '.' AS key")


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    is_block = when(col("verdict").isin(*VERDICTS), col("verdict") == "block")
    is_block = is_block.otherwise(
        raise_error(format_string("A verdict is allow or block, not %s.", "verdict"))
    )
    keys = [
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    ]
    deduplicated = (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(*keys)
        .agg(bool_or(is_block).alias("blocks"))
    )
    return checkpoint(
        deduplicated.selectExpr(
            "host", "path", "IF(blocks, 'block', 'allow') AS verdict"
        )
    )


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``labels`` (each URL's matching rule hosts) with the longest matching ``rule`` and its ``verdict``."""
    url_columns = urls.drop("labels").columns
    candidates = (
        urls.withColumn("row", monotonically_increasing_id())
        .selectExpr("row", *url_columns, "explode(labels) AS rule_host")
        .selectExpr("*", "rule_host || '/' || path AS key")
    )
    rule_paths = rules.selectExpr(
        "host || '/' || path AS key", "verdict || ' ' || host || path AS label"
    )
    longest_match_sql = "split(try_element_at(labels, -1), ' ', 2) AS fit"
    matches = prefix_join(candidates, rule_paths, "row").selectExpr(
        "*", longest_match_sql
    )
    ranking = (
        "struct(length(fit[1]), length(rule_host), fit[1] AS rule, fit[0] AS verdict)"
    )
    return summarise(
        matches, ["row", *url_columns], {"best": f"max({ranking})"}
    ).select(*url_columns, "best.rule", "best.verdict")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, the URL's ``host`` and ``path``, the matched ``rule`` and the ``verdict`` for each page.

    The host runs from the first ``://`` to the next slash, ``?`` or ``#`` and is ASCII-lowercased. The path continues
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Null ids and duplicate rows are allowed.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host and then by
    block over allow. A null path matches all paths, and rules with a null host or verdict are ignored. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Empty input returns no rows, and other columns are not
    read. URLs are not truncated, so long ones add proportionally to the cost of each sort.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {', '.join(VERDICTS)}.")
    rules = _deduplicate_rules(rules)
    urls = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )

    rule_hosts = rules.select(
        _reversed_host_key(), col("host").alias("label")
    ).distinct()
    joined = prefix_join(urls.select("*", _reversed_host_key()), rule_hosts, "page_id")
    matched = joined.filter("size(labels) > 0")
    unmatched = joined.filter("size(labels) = 0").drop("labels")
    return (
        _match_longest_rule(matched, rules)
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna(default, "verdict")
    )
