"""Test the entry points and the end-to-end pipeline on sample, edge-case and empty tables."""

import subprocess
import sys
from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from cohortlens.catalog import public_functions
from cohortlens.execution import run_concurrently
from cohortlens.llm import queries, recipe, sql
from cohortlens.llm.rows import join_sparse_results, join_on_document_key, text_hash
from cohortlens.llm.tables import SCHEMAS
from cohortlens.sources.release import get_latest_release
from tests.llm.corpus import (
    document,
    documents,
    create_dataframe,
    junk,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_map, get_physical_plan


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in {
        **SCHEMAS,
        "embeddings": "vec_id bigint, embedding array<float>",
    }.items():
        create_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus of prose (IDs below 300), junk (300+), repetitive text (400+) and (near-)duplicates (500+)."""
    languages = enumerate(["en", "en", "fi"] * 100)
    rows = [
        (n, prose(n + 10, lang=lang), lang, "web" if n % 5 else "book")
        for n, lang in languages
    ]
    rows += [(n, junk(n)) for n in range(300, 345)]
    rows += [(n, f"{prose(n, 12)} " * 10) for n in range(400, 410)]
    rows += [
        (n, prose(0, 3000) + " ly" * (n % 2)) for n in range(500, 520)
    ] + make_edge_case_rows()
    labels = [(n, int(n < 300)) for n in range(0, 345, 2)]
    corpus_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        spark, corpus_dir, documents=[document(*row) for row in rows], labels=labels
    )


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path):
    chunks = corpus_pipeline.run(spark, planted, str(tmp_path)).collect()
    release = get_latest_release(spark, str(tmp_path))
    stage_dfs = [release.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )

    without_edge_cases = (df.where("doc_id BETWEEN 0 AND 999") for df in stage_dfs)
    after_perplexity, after_rules, after_dedup, after_mixing = (
        [row.doc_id for row in df.collect()] for df in without_edge_cases
    )
    assert sorted(after_perplexity) == [*range(300), *range(400, 410), *range(500, 520)]
    assert sorted(after_rules) == [*range(300), *range(500, 520)]
    assert sorted(after_dedup) == [*range(300), 500]
    assert set(after_mixing) < set(after_dedup)
    assert sum(n % 5 == 0 for n in after_mixing) > 1.3 * sum(
        n % 5 == 0 for n in after_dedup
    )

    packed = Counter(
        (chunk.doc_id, token)
        for chunk in chunks
        for token in enumerate(unpack_token_ids(chunk.ids), chunk.start)
    )
    expected = (
        (row.doc_id, reference_token_ids("byte_bpe_50k.json", row.text) + [0])
        for row in stage_dfs[-1].collect()
    )
    assert packed == Counter(
        (doc_id, token) for doc_id, ids in expected for token in enumerate(ids)
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)

    assert collect_as_map(release.read("unjudged_languages"), "lang", "documents") == {
        "": 2
    }
    assert {"en", "fi", "web", "book"} <= {
        row.name for row in release.read("mixture_totals").collect()
    }


def test_copies_are_numbered_and_shuffled_independently_of_partitioning(spark):
    rows = [(n, prose(n, 40)) for n in range(300) for _ in range(1 + n % 3)]
    docs = documents(spark, rows)
    from_sorted, from_repartitioned = (
        recipe.pack(spark, df, {}).collect()
        for df in (docs.sort("doc_id"), docs.repartition(11))
    )
    assert sorted(from_sorted) == sorted(from_repartitioned)
    first_chunk_keys = sorted(
        (chunk.doc_id, chunk["copy"])
        for chunk in from_repartitioned
        if chunk.start == 0
    )
    assert first_chunk_keys == [
        (n, copy) for n in range(300) for copy in range(1 + n % 3)
    ]
    adjacent_duplicates = sum(
        (a.doc_id, a.start) == (b.doc_id, b.start) for a, b in pairwise(from_sorted)
    )
    assert adjacent_duplicates < len(from_repartitioned) / 50


@pytest.mark.parametrize("is_small", [True, False])
def test_sparse_join_avoids_shuffling_unmatched_rows(
    spark, scattered, monkeypatch, is_small
):
    monkeypatch.setattr("cohortlens.execution.BROADCAST_BYTES", 10_000 * is_small)
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).checkpoint()
    subset_df = (
        docs.where("nvl(doc_id, 0) % 1000 = 0")
        .select("doc_id", text_hash(), "n_chars")
        .distinct()
    )
    verdicts_df = subset_df.withColumnRenamed("n_chars", "verdict").checkpoint()
    for how in ("inner", "left", "left_anti", "left_semi"):
        joined_df = join_sparse_results(docs, verdicts_df, how)
        assert (
            "SortMergeJoin" in get_physical_plan(joined_df),
            "_sieve" in get_physical_plan(joined_df),
        ) == (not is_small,) * 2
        assert Counter(joined_df.collect()) == Counter(
            join_on_document_key(docs, verdicts_df, how).collect()
        )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, planted):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    results = run_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, planted).collect(),
        corpus_pipeline.STAGES,
    )
    assert all(results)
    assert all(set(rows) <= set(docs.collect()) for rows in results[:-1])


def test_empty_tables_produce_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    entry_points = {**public_functions(queries), "pipeline": corpus_pipeline.run}
    results = run_concurrently(
        spark, lambda query: query(spark, corpus_dir).collect(), entry_points.values()
    )
    assert dict(zip(entry_points, results)) == dict.fromkeys(entry_points, [])


def test_entry_points_handle_invalid_utf8(spark, tmp_path):
    # Synthetic corruption: an invalid byte and a truncated multi-byte character.
    text_expr = (
        "string(unhex('FF')) || ' http://a.com/ MIT License ' || string(unhex('E282'))"
    )
    text_cols = (f"{text_expr} AS {name}" for name in ("text", "html", "url", "path"))
    corrupt_df = spark.range(1).selectExpr(
        "id AS doc_id", "id AS page_id", "id AS conv_id", "1L AS quality", *text_cols
    )
    corrupt_df.write.parquet(f"{tmp_path}/row")
    table_paths = dict.fromkeys(SCHEMAS, f"{tmp_path}/row")
    text_queries = [
        query
        for query in public_functions(queries).values()
        if query is not queries.embedding_near_duplicates
    ]
    assert all(
        run_concurrently(
            spark, lambda query: query(spark, table_paths).collect(), text_queries
        )
    )


def test_url_verdicts_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{sample_tables}/pages.parquet'"
        )
        assert_same_rows(
            queries.url_verdicts(spark, sample_tables),
            connection.sql(sql.URL_VERDICTS).to_arrow_table(),
        )


@pytest.mark.parametrize(
    ("query", "caught"),
    [(queries.perplexity_verdicts, 0.6), (queries.quality_rule_verdicts, 0.95)],
)
def test_filters_agree_with_held_out_labels(
    spark, sample_tables, tmp_path, query, caught
):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    docs_path = f"{sample_tables}/documents.parquet"
    labels_df.where("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels")
    verdicts_df = query(spark, {"documents": docs_path, "labels": f"{tmp_path}/labels"})
    held_out = verdicts_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    high_quality = held_out[
        (held_out["quality"] == 1) & (held_out.get("base_failed", False) == 0)
    ]
    assert high_quality["kept"].mean() >= 0.99
    assert 1 - held_out[held_out["quality"] == 0]["kept"].mean() >= caught


def test_cli_lists_entry_points():
    command = [sys.executable, "-m", "cohortlens.llm", "list"]
    repo_root = Path(corpus_pipeline.__file__).parent
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    )
    assert [line.split()[0] for line in result.stdout.splitlines()] == list(
        public_functions(queries)
    )
