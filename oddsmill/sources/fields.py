"""Field profiling for JSON documents with an unknown schema."""

import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from oddsmill.schemas import LONG, STRING, schema
from oddsmill.sources.strict_json import JsonNumber, parse_json_object

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD_COUNTS_TYPE = ArrayType(
    schema(json_path=STRING, json_type=STRING, occurrences=LONG)
)
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def count_fields(body: str | None) -> list[tuple[bytes, str, int]]:
    """Return (path, type, count) for all non-root values; empty if the body is not a JSON object."""
    stack = list((parse_json_object(body) or {}).items())
    counts = Counter()
    while stack:
        path, value = stack.pop()
        counts[path, type(value)] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return [
        (path.encode(errors="replace"), _JSON_TYPE_NAMES[value_type], count)
        for (path, value_type), count in counts.items()
    ]


def field_counts(body: Column) -> Column:
    """Apply `count_fields` to each body, returning an array of (json_path, json_type, occurrences)."""
    arrow_type = to_arrow_type(_FIELD_COUNTS_TYPE)

    @arrow_udf(_FIELD_COUNTS_TYPE)
    def count_json_fields(bodies: pa.Array) -> pa.Array:
        return pa.array([count_fields(text.as_py()) for text in bodies], arrow_type)

    return count_json_fields(make_valid_utf8(body))
