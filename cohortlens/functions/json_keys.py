"""Deduplication of JSON object keys, since Spark's parser rejects duplicate keys by default."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _written(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [f"{json.dumps(key)}:{_written(item)}" for key, item in value.items()]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_written(item) for item in value]) + "]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _deduplicate_keys(text: str) -> str:
    """Remove duplicate keys, parsing numbers as bytes to preserve their original representation."""
    return _written(json.loads(text, parse_float=str.encode, parse_int=str.encode))


def deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate keys in valid JSON of moderate depth, keeping the last value. Null input returns null."""

    @arrow_udf("string")
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                document and _deduplicate_keys(document)
                for document in texts.to_pylist()
            ],
            pa.string(),
        )

    return rewrite(text)
