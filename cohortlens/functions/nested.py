"""Array and map column operations that have no single built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    col,
    get,
    lit,
    map_filter,
    map_from_entries,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
)


def filter_and_extract_field(
    records: Column | str, predicate: Callable[[Column], Column], field: str
) -> Column:
    """Extract the non-null ``field`` values from structs matching ``predicate``, preserving array order."""
    return array_compact(F.filter(records, predicate)[field])


def array_max_by(records: Column, field: str) -> Column:
    """Return the first struct with the maximum ``field``, or null if there are no non-null values."""
    position = array_position(records[field], array_max(records[field]))
    return get(records, position.cast("int") - 1)


def last_named_value(entries: Column | str, name: str) -> Column:
    """Return the ``value`` of the last entry matching ``name`` in an array of name/value structs."""
    return try_element_at(
        F.filter(entries, lambda entry: entry["name"] == name), lit(-1)
    )["value"]


def entries_to_map(entries: str) -> Column:
    """Convert an array of name/value structs to a map, keeping the last value per name and dropping null names."""
    names = reverse(col(entries)["name"])
    count = size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(names, entry["name"]) == count - index,
    )
    return map_from_entries(
        transform(deduplicated, lambda entry: struct(entry["name"], entry["value"]))
    )


def drop_map_keys(mapping: Column | str, keys: Sequence[str]) -> Column:
    """Remove the given keys from a map."""
    return map_filter(mapping, lambda key, _: ~key.isin(*keys))
