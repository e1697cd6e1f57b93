"""Parse JSON string columns, extract fields by schema, and profile the structure of the documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.functions import variant
from cohortlens.functions.json_keys import deduplicate_json_keys
from cohortlens.functions.json_parsing import (
    ProjectionPaths,
    folded,
    is_object,
    parsed_object,
    try_parse_object,
)
from cohortlens.functions.literals import quoted
from cohortlens.operators.rollup import summarise

PREVIEW_LENGTH = 80

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


class JsonField(NamedTuple):
    """A field's JSON path, its reader from :mod:`cohortlens.functions.variant`, and its default as a SQL expression."""

    path: str
    read: Callable[[str, str], str] = variant.text
    default: str = "NULL"


# Maps output column names to the fields to extract from a document or array element.
JsonSchema = Mapping[str, JsonField]


def read_fields(column: str, schema: JsonSchema) -> list[str]:
    """Build aliased SQL expressions that extract the ``schema`` fields from a variant ``column``."""
    return [
        f"coalesce({field.read(column, field.path)}, {field.default}) AS {quoted(name)}"
        for name, field in schema.items()
    ]


def read_records(column: str, path: str, schema: JsonSchema) -> str:
    """Build a SQL expression that reads the JSON array at ``path`` as an array of typed structs."""
    return f"transform({variant.array_elements(column, path)}, record -> struct({', '.join(read_fields('record', schema))}))"


def get_schema_paths(schema: JsonSchema, *array_paths: str) -> tuple[str, ...]:
    """Return the full JSON paths of the ``schema`` fields, nested under ``array_paths`` (outermost first)."""
    prefix = "".join(f"{path.removeprefix('$')}[0]" for path in array_paths)
    return tuple(
        f"${prefix}{field.path.removeprefix('$')}" for field in schema.values()
    )


def parse_objects(
    df: DataFrame, json_col: str, projection: ProjectionPaths = (), where: str = "true"
) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, which is null unless the text is exactly one valid JSON object.

    Only rows matching the SQL predicate ``where`` are parsed. Malformed input never raises, and nesting depth is
    unlimited. Payloads over 128 MiB are pruned to the paths in ``projection``; a valid object yields null only if
    that also fails. For duplicate keys, the last value is kept. Unless ``DUPLICATE_KEYS_SETTING`` is enabled for the
    session, the few payloads with duplicate keys may fall back to Python for deduplication.
    """
    text = f"IF({where}, {quoted(json_col)}, NULL)"
    # Spark never inlines generator output into downstream filters and projections, so each payload is parsed once.
    parsed_df = df.selectExpr(
        "*", f"explode(array({parsed_object(text, projection)})) AS document"
    )
    if df.sparkSession.conf.get(DUPLICATE_KEYS_SETTING).lower() == "true":
        return parsed_df
    rejected_sql = f"explode(array(IF(document IS NULL AND {is_object(text)}, {folded(text)}, NULL))) AS _refused"
    deduped_df = parsed_df.selectExpr("*", rejected_sql).withColumn(
        "_mended", deduplicate_json_keys(col("_refused"))
    )
    return deduped_df.selectExpr(
        *map(quoted, df.columns),
        f"explode(array(coalesce(document, {try_parse_object('_mended')}))) AS document",
    )


def flatten_records(
    df: DataFrame,
    path: str,
    keep_cols: Sequence[str],
    schema: JsonSchema,
    position: str | None = None,
) -> DataFrame:
    """Explode the array at ``path`` in ``document`` into one row per element and extract the ``schema`` fields.

    ``position``, if given, names an output column for the element's zero-based index.
    """
    exploded_df = df.selectExpr(
        *keep_cols,
        f"posexplode({variant.array_elements('document', path)}) AS (_position, _element)",
    )
    position_exprs = [f"_position AS {position}"] if position else []
    return exploded_df.selectExpr(
        *keep_cols, *position_exprs, *read_fields("_element", schema)
    )


def profile_json_structure(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profile the frequency and structure of values in ``document`` by group, top-level key and JSON type.

    Reports keys for objects, lengths and first-element keys for arrays, and a preview for scalars. Child keys are
    deduplicated before ``collect_list``, so the collected list is bounded by the size of the output string.
    """
    group_cols = [*by, "top_key", "json_kind"]
    values_df = (
        df.selectExpr(
            *by, f"explode({variant.entries('document', '$')}) AS (top_key, value)"
        )
        .selectExpr("*", f"{variant.kind('value')} AS json_kind")
        .selectExpr(
            *group_cols,
            f"IF(json_kind = 'array', size({variant.array_elements('value', '$')}), NULL) AS length",
            f"""IF(json_kind IN ('object', 'array'), NULL,
                left(coalesce(try_cast(value AS string), 'null'), {PREVIEW_LENGTH})) AS preview""",
            f"""map_keys(IF(json_kind = 'array',
                {variant.entries("value", "$[0]")}, {variant.entries("value", "$")})) AS child_keys""",
        )
    )
    child_stats_df = summarise(
        values_df.selectExpr(
            *group_cols,
            "length",
            "preview",
            "posexplode_outer(child_keys) AS (child_no, child_key)",
        ),
        [*group_cols, "child_key"],
        {
            "documents": "count_if(coalesce(child_no, 0) = 0)",
            "min_length": "min(length)",
            "max_length": "max(length)",
            "preview": "min(preview)",
        },
    )
    return summarise(
        child_stats_df,
        group_cols,
        {
            "documents": "sum(documents)",
            "min_length": "min(min_length)",
            "max_length": "max(max_length)",
            "child_keys": "array_join(sort_array(collect_list(child_key)), ',')",
            "preview": "min(preview)",
        },
    )
