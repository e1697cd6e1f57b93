"""Test sweep-line URL matching against a brute-force check of every rule on every URL."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlens.llm.recipe import URL_RULE_SCHEMA, URL_RULES
from cohortlens.llm.url_filter import classify_urls, prefix_join
from tests.llm.corpus import create_dataframe, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"

pytestmark = pytest.mark.usefixtures("scattered")


def test_classifies_example_and_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#/x": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://a.net/fr/": ("example.com", "", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "x://É.net/fr/\n🙂 z": ("É.net", "/fr/\n🙂 z", "net/fr/", "block"),
        "://net/es/"
        + "a" * 100_000: ("net", "/es/" + "a" * 100_000, "net/es/", "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    rows = [*enumerate(expected), *[(None, "http://example.com/EN/")] * 2, (0, None)]
    pages_df = with_conflicting_columns(create_dataframe(spark, rows, PAGES_SCHEMA))
    classified_df = classify_urls(
        pages_df, create_dataframe(spark, URL_RULES, URL_RULE_SCHEMA)
    )
    assert Counter(classified_df.collect()) == Counter(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_nested_rules_match_brute_force_across_partitions(spark):
    rng = random.Random(2)

    def generate_host_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", ""], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/b c", "/é"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path(3, 3)) for _ in range(300)
    ]
    host_paths = [generate_host_path(5, 5) for _ in range(1500)] + [
        ("b.a", "/a/a")
    ] * 800

    def classify_brute_force(host, path):
        matches = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for verdict, rule_host, prefix in rules
            if re.search(rf"(^|\.){re.escape(rule_host)}$", host)
            and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(None, "block"))[-2:]

    pages_df = create_dataframe(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)],
        PAGES_SCHEMA,
    )
    raw_rules = [(verdict, host.upper(), path or None) for verdict, host, path in rules]
    raw_rules += [(None, "a", ""), ("block", None, "")]
    classified_df = classify_urls(
        pages_df, create_dataframe(spark, raw_rules, URL_RULE_SCHEMA), default="block"
    )
    assert sorted(classified_df.collect()) == [
        (n, *classify_brute_force(*host_path)) for n, host_path in enumerate(host_paths)
    ]


def test_hot_key_is_distributed_across_partitions(spark):
    points_df = spark.range(4000).selectExpr("id", "'abc' AS key")
    intervals_df = create_dataframe(
        spark,
        [("a", "outer"), ("abc", "inner"), ("aa", "beside")],
        "key string, label string",
    )
    joined_rows = (
        prefix_join(points_df, intervals_df, "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert all(row.labels == ["outer", "inner"] for row in joined_rows)
    assert max(Counter(row.task for row in joined_rows).values()) < 1000


def test_empty_rules_default_to_allow_and_invalid_verdict_raises(spark):
    pages_df = create_dataframe(spark, [(1, "http://a/")], PAGES_SCHEMA)
    assert classify_urls(
        pages_df, create_dataframe(spark, [], URL_RULE_SCHEMA)
    ).collect() == [(1, "a", "/", None, "allow")]
    with pytest.raises(Exception, match="not deny"):
        classify_urls(
            pages_df, create_dataframe(spark, [("deny", "a", "/")], URL_RULE_SCHEMA)
        )
