"""Parse JSON bodies against an explicit schema, isolating bad values to their own fields.

A value whose type does not match the schema becomes null without affecting sibling fields. A schema
can contain:

- structs and arrays, for JSON objects and arrays;
- strings, for the text of any non-null value, as defined by `strict_json.to_text`;
- booleans named `has_KEY`, which indicate whether an object has that key, even with a null value;
- integers named `n_keys`, which count an object's keys. Their sibling fields must be scalars.

The two parsers produce the same result. `parse_json_in_jvm` parses a body once into a variant,
which preserves the type of every value. It returns null for the rare body that it cannot parse
losslessly. `parse_json_in_python` handles any body, with no limit on depth or length.
"""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from oddsmill.schemas import STRING
from oddsmill.sources.strict_json import (
    HAS_KEY_PREFIX,
    KEY_COUNT_FIELD,
    project_to_schema,
    parse_json_object,
)

# Decimals of up to this many characters round-trip through a double without losing precision.
_SHORT_DECIMAL_PATTERN = r"\A-?[0-9.]{1,15}\z"


def apply_if_not_null(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, or null if `value` is null. An expensive `value` is evaluated once."""
    return transform(array(value), lambda x: when(x.isNotNull(), func(x)))[0]


def parse_json_in_python(body: Column, schema: str) -> Column:
    """Parse `body` as `schema`, returning null unless it is exactly one complete JSON object."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def read_json(bodies: pa.Array) -> pa.Array:
        texts = bodies.to_pylist()
        return pa.array(
            [
                project_to_schema(text and parse_json_object(text), struct_type)
                for text in texts
            ],
            arrow_type,
        )

    return read_json(make_valid_utf8(body))


def parse_json_in_jvm(body: Column, schema: str) -> Column:
    """Parse like `parse_json_in_python`, but also return null if the JVM cannot do so losslessly.

    This happens when the body has duplicate keys or exceeds the limits of Spark's parser. It also
    happens when the schema requests the text of a value that a variant would reformat: an array, an
    object, or a number with an exponent or many digits. Otherwise, fields outside the schema never
    affect the result.
    """
    struct_type = StructType.fromDDL(schema)
    # Spark ignores content after the first JSON value, so append a random sentinel to detect it.
    sentinel = uuid.uuid4().hex
    wrapped_body = try_parse_json(concat(lit("["), body, lit(f',"{sentinel}"]')))

    def unwrap_document(pair: Column) -> Column:
        document = try_variant_get(
            pair, "$[0]", _to_variant_schema(struct_type).simpleString()
        )
        return when(try_variant_get(pair, "$[1]", "string") == sentinel, document)

    document = apply_if_not_null(
        apply_if_not_null(wrapped_body, unwrap_document),
        lambda raw: _cast_variants(raw, struct_type, sentinel),
    )
    return apply_if_not_null(
        document, lambda parsed: when(~parsed.cast(STRING).contains(sentinel), parsed)
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Return a type with the same nesting as `data_type` and a variant for every leaf."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    if not isinstance(data_type, StructType):
        return VariantType()
    if KEY_COUNT_FIELD in data_type.names:
        return MapType(STRING, VariantType())
    types_by_key = {
        field.name.removeprefix(HAS_KEY_PREFIX): _to_variant_schema(field.dataType)
        for field in data_type
    }
    return StructType([StructField(*field) for field in types_by_key.items()])


def _cast_variants(raw: Column, data_type: DataType, sentinel: str) -> Column:
    """Cast `raw` from `_to_variant_schema(data_type)` to `data_type`.

    Values that cannot be converted to text losslessly are replaced with `sentinel`.
    """
    if isinstance(data_type, ArrayType):
        return transform(
            raw,
            lambda element: _cast_variants(element, data_type.elementType, sentinel),
        )
    if not isinstance(data_type, StructType):
        return _variant_to_string(raw, sentinel)

    def cast_field(name: str, field_type: DataType) -> Column:
        if name == KEY_COUNT_FIELD:
            return size(raw)
        value = raw[name.removeprefix(HAS_KEY_PREFIX)]
        return (
            value.isNotNull()
            if name.startswith(HAS_KEY_PREFIX)
            else _cast_variants(value, field_type, sentinel)
        )

    field_cols = [
        cast_field(field.name, field.dataType).alias(field.name) for field in data_type
    ]
    return when(raw.isNotNull(), struct(*field_cols))


def _variant_to_string(value: Column, sentinel: str) -> Column:
    variant_type = schema_of_variant(value)
    text = value.try_cast(STRING)
    decimal_text = when(text.contains("."), text).otherwise(concat(text, lit(".0")))
    return (
        when(
            value.isNull() | variant_type.isin("STRING", "BIGINT", "BOOLEAN", "VOID"),
            text,
        )
        .when(
            variant_type.startswith("DECIMAL") & text.rlike(_SHORT_DECIMAL_PATTERN),
            decimal_text,
        )
        .otherwise(sentinel)
    )
