"""SQL expressions for validating and parsing JSON. They never raise and can be used inside lambdas.

Variants have depth and size limits. Valid documents that exceed them go through a fallback parse, which adds no
cost for other documents. The fallback prunes everything except the projected paths. If nesting is too deep, it
first encodes the deepest subtrees as strings, which :func:`unfold_json` restores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from cohortlens.functions.literals import quoted

# JSON paths to project from a document, such as '$.teams[0].id'. Any array index matches all elements.
ProjectionPaths = Collection[str]

# Deeper containers are encoded as strings. Spark traverses variants recursively, so they must stay shallow.
MAX_DEPTH = 100

# A variant is limited to 128 MiB and is less than eight times the size of its JSON text.
SAFE_VARIANT_BYTES = 16 * 2**20

# The parser ignores content after the first value. Wrapping the input in an array with a unique sentinel detects it.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_FOLD_MARKER = f"fold_{uuid.uuid4().hex}"

_NO_LIMIT = f"'{2**31 - 1}'"
_PARSER_OPTIONS = f"'allowSingleQuotes', 'false', 'maxStringLen', {_NO_LIMIT}, 'maxNumLen', {_NO_LIMIT}"
_STRICT_PARSER_OPTIONS = f"{_PARSER_OPTIONS}, 'allowNonNumericNumbers', 'false'"

# Matches a bracket or the text between two brackets. Brackets inside string literals are treated as text.
_JSON_SEGMENT_PATTERN = r'[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++'


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _append_end_marker(text: str) -> str:
    return rf"""IF({text} RLIKE r'\A\s*\{{', concat('[', {text}, ',{{"{_END_MARKER}": true}}]'), NULL)"""


def is_object(text: str, allow_non_finite: bool = False) -> str:
    """Check that ``text`` is exactly one JSON object. Values are not materialised, so any size or depth works."""
    options = f"map({_PARSER_OPTIONS if allow_non_finite else _STRICT_PARSER_OPTIONS}, 'maxNestingDepth', {_NO_LIMIT})"
    parsed = f"from_json({_append_end_marker(text)}, 'array<struct<{_END_MARKER} boolean>>', {options})"
    return f"(get({parsed}, 1).{_END_MARKER} IS TRUE)"


def try_parse_object(text: str) -> str:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON object that fits a variant as is."""
    parsed = f"from_json({_append_end_marker(text)}, 'array<variant>', map({_STRICT_PARSER_OPTIONS}, 'maxNestingDepth', '{MAX_DEPTH + 1}'))"
    has_end_marker = f"try_variant_get(get(_listed, 1), '$.{_END_MARKER}', 'boolean')"
    return _let("_listed", parsed, f"IF({has_end_marker}, _listed[0], NULL)")


def _schema_for_paths(paths: Collection[list[str]]) -> str:
    """Build the minimal DDL schema covering ``paths``, each given as a list of segments."""
    children: dict[str, list[list[str]]] = {}
    for segment, *rest in filter(None, paths):
        children.setdefault(segment, []).append(rest)
    if not all(paths) or ("[" in children and len(children) > 1):
        return "variant"
    if "[" in children:
        return f"array<{_schema_for_paths(children['['])}>"
    return f"struct<{', '.join(f'{quoted(key[1:])} {_schema_for_paths(rest)}' for key, rest in children.items())}>"


def _prune_json(text: str, outline: ProjectionPaths) -> str:
    """Prune a valid JSON object to the paths in ``outline``, returning JSON text or null on a schema mismatch."""
    schema = _schema_for_paths([re.findall(r"\[|\.[^.\[]+", path) for path in outline])
    options = f"map({_STRICT_PARSER_OPTIONS}, 'maxNestingDepth', '{MAX_DEPTH}', 'columnNameOfCorruptRecord', '{_END_MARKER}')"
    fields = f"from_json({text}, '{schema.removesuffix('>')}, {_END_MARKER} string>', {options})"
    return _let(
        "_fields", fields, f"IF(_fields.{_END_MARKER} IS NULL, to_json(_fields), NULL)"
    )


def folded(text: str) -> str:
    """Encode containers nested deeper than ``MAX_DEPTH`` in valid JSON as strings, without using recursion."""
    next_state = f"""named_struct(
        'depth', _scan.depth + CASE WHEN _piece IN ('[', '{{') THEN 1 WHEN _piece IN (']', '}}') THEN -1 ELSE 0 END,
        'offset', _scan.offset + octet_length(_piece),
        'cuts', CASE
            WHEN _scan.depth = {MAX_DEPTH} AND _piece IN ('[', '{{') THEN _scan.cuts || array(_scan.offset)
            WHEN _scan.depth = {MAX_DEPTH + 1} AND _piece IN (']', '}}') THEN _scan.cuts || array(_scan.offset + 1)
            ELSE _scan.cuts END)"""
    length = "coalesce(get(_scan.cuts, _place + 1), _scan.offset) - _cut"
    segment = f"substr(_bytes, _cut + 1, {length})"
    encoded = f"""IF(_place % 2 = 0, string({segment}), concat('"{_FOLD_MARKER}', hex({segment}), '{_FOLD_MARKER}"'))"""
    scan = f"""aggregate(
        regexp_extract_all(string(_bytes), r'{_JSON_SEGMENT_PATTERN}', 0),
        named_struct('depth', 0, 'offset', 0, 'cuts', array(0)),
        (_scan, _piece) -> {next_state},
        _scan -> array_join(transform(_scan.cuts, (_cut, _place) -> {encoded}), ''))"""
    return _let("_bytes", f"binary(make_valid_utf8({text}))", scan)


def unfold_json(text: str) -> str:
    """Restore the JSON subtrees that :func:`folded` encoded as strings."""
    parts = f"""split({text}, '"{_FOLD_MARKER}|{_FOLD_MARKER}"')"""
    return f"array_join(transform({parts}, (_part, _place) -> IF(_place % 2 = 0, _part, string(unhex(_part)))), '')"


def parsed_object(text: str, outline: ProjectionPaths = ()) -> str:
    """Parse ``text`` as a variant, keeping at least the paths in ``outline``, or all paths if it is empty.

    The result is null if the text is not exactly one JSON object, or if the fallback parse also fails.
    """
    shallow = f"IF(_folds, {folded(text)}, {text})"
    pruned = (
        _let("_text", shallow, f"coalesce({_prune_json('_text', outline)}, _text)")
        if outline
        else shallow
    )
    attempt = _let("_reduced", pruned, try_parse_object("_reduced"))
    fallback_parse = f"aggregate(array(false, true), NULL::variant, (_held, _folds) -> coalesce(_held, {attempt}))"
    return f"coalesce({try_parse_object(text)}, IF({is_object(text)}, {fallback_parse}, NULL))"
