"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import Source, locate_table

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "files": "doc_id bigint, path string, text string",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
}
TABLES = (*SCHEMAS, "embeddings")


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema. ``embeddings`` uses its stored schema, in single or double precision."""
    path, file_format = locate_table(spark, source, name)
    return spark.read.load(path, file_format, SCHEMAS.get(name))


def read_trusted_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality."""
    return (
        read_corpus_table(spark, source, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
