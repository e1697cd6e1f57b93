"""Typed accessors for parsed JSON (Spark's ``variant``), as SQL expressions that can be used inside lambdas.

Missing values, JSON nulls and type mismatches return SQL null without affecting other values.
``from_json`` does not guarantee this: one element of the wrong type can make the entire array null.
"""

from __future__ import annotations

from cohortlens.functions.json_parsing import unfold_json
from cohortlens.functions.literals import text_literal

# Prefixes of the SQL type names used for JSON strings, integers and fractional numbers.
_STRING_TYPE_PREFIX = "'STRI'"
_INTEGER_TYPE_PREFIX = "'BIGI'"
_NUMERIC_TYPE_PREFIXES = f"{_INTEGER_TYPE_PREFIX}, 'DECI', 'DOUB'"


def _variant_get(node: str, path: str, data_type: str) -> str:
    return f"try_variant_get({node}, {text_literal(path)}, '{data_type}')"


def _get_if_type(node: str, path: str, prefixes: str, data_type: str) -> str:
    return f"IF(left(schema_of_variant({member(node, path)}), 4) IN ({prefixes}), {_variant_get(node, path, data_type)}, NULL)"


def member(node: str, path: str) -> str:
    """Extract the value at ``path`` as a variant."""
    return node if path == "$" else _variant_get(node, path, "variant")


def kind(node: str, path: str = "$") -> str:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'.

    The type is read from the first character. Schema inference would merge the keys of every element of a long array.
    """
    return f"""CASE coalesce(left(to_json({member(node, path)}), 1), 'n')
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def string(node: str, path: str) -> str:
    """Extract a JSON string unchanged."""
    return _get_if_type(node, path, _STRING_TYPE_PREFIX, "string")


def text(node: str, path: str) -> str:
    """Extract a JSON string or number as a string, since services send identifiers as either type."""
    return _get_if_type(
        node, path, f"{_STRING_TYPE_PREFIX}, {_NUMERIC_TYPE_PREFIXES}", "string"
    )


def integer(node: str, path: str) -> str:
    """Extract a JSON integer literal that fits in an int."""
    return _get_if_type(node, path, _INTEGER_TYPE_PREFIX, "int")


def long(node: str, path: str) -> str:
    """Extract a JSON integer literal that fits in a bigint."""
    return _get_if_type(node, path, _INTEGER_TYPE_PREFIX, "bigint")


def number(node: str, path: str) -> str:
    """Extract any JSON number as a double."""
    return _get_if_type(node, path, _NUMERIC_TYPE_PREFIXES, "double")


def boolean(node: str, path: str) -> str:
    """Extract a JSON boolean."""
    return _get_if_type(node, path, "'BOOL'", "boolean")


def any_number(node: str, path: str) -> str:
    """Extract any JSON number as a variant to preserve its original representation."""
    return _get_if_type(node, path, _NUMERIC_TYPE_PREFIXES, "variant")


def json_text(node: str, path: str) -> str:
    """Serialise a value of any depth back to JSON. JSON null becomes SQL null."""
    return unfold_json(f"nullif(to_json({member(node, path)}), 'null')")


def array_elements(node: str, path: str) -> str:
    """Extract a JSON array as an array of variants, or an empty array if there is none at ``path``."""
    return f"coalesce({_variant_get(node, path, 'array<variant>')}, array())"


def entries(node: str, path: str) -> str:
    """Extract a JSON object as a map of keys to variants, or an empty map if there is none at ``path``."""
    return f"coalesce({_variant_get(node, path, 'map<string,variant>')}, map())"
