"""JSON parsing with strict schema enforcement.

Spark's parser ignores trailing content after the first value and coerces any value in a string
field to a string. To detect trailing content, the input is wrapped in an array and followed by a
sentinel with a random field name that the input cannot forge. The array has two elements, with the
sentinel second, only if the input is exactly one value. The rare input that may have a non-string
value in a string field is parsed again into variants, which preserve the original JSON type.
"""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pricetrail.functions.columns import ColumnOrName, as_column, evaluate_once

# Sentinel and corrupt-record field names, randomized so that input cannot collide with them.
_SEAL = f"seal_{uuid4().hex}"
_MALFORMED = f"malformed_{uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}

# JSON type by a value's first character; strings get a marker prefix. Anything else is a number.
_STRING_MARKER = "s"
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Matches a field name containing an escape sequence, which could decode to any name.
_ESCAPED_NAME_PATTERN = r'\\[^"\\]*+"\s*+:'


def with_field_types(
    df: DataFrame, output_column: str, text: ColumnOrName
) -> DataFrame:
    """Add `output_column` with the `name` and JSON `type` of each top-level field.

    The result is null unless `text` is a single object. The types are 'null', 'boolean', 'number',
    'string', 'array' and 'object'. Values are read as JSON text, so every string is first prefixed
    with a marker to distinguish "5" from 5.
    """
    marked_text = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))

    def describe_field(field: Column) -> Column:
        json_type = try_element_at(type_map, left(field["value"], lit(1)))
        json_type = when(field["value"].isNull(), "null").otherwise(
            coalesce(json_type, lit("number"))
        )
        return struct(
            substr(field["key"], lit(2)).alias("name"), json_type.alias("type")
        )

    parsed = with_json_object(
        df, output_column, marked_text, MapType(StringType(), StringType())
    )
    return parsed.withColumn(
        output_column, transform(map_entries(output_column), describe_field)
    )


def get_value_if_type(variant: ColumnOrName, data_type: str) -> Column:
    """Return the variant's value if its type is `data_type` ('string' or 'boolean'), else null."""
    is_of_type = schema_of_variant(variant) == data_type.upper()
    return when(is_of_type, as_column(variant).try_cast(data_type))


def with_json_object(
    df: DataFrame,
    output_column: str,
    text: ColumnOrName,
    schema: StructType | MapType,
    raw_strings: bool = False,
) -> DataFrame:
    """Parse `text` into `output_column`; null unless it is a single object matching `schema`.

    An object matches if each declared field is missing, null or of the declared type; integers are
    valid doubles. Undeclared fields are dropped, and variant fields accept any value. With
    `raw_strings`, string fields also accept any value and store its JSON text.
    """
    text = as_column(text)
    envelope = col(output_column)
    value, sentinel = get(envelope[_SEAL], 0), get(envelope[_SEAL], 1)[_SEAL]
    element_schema = schema
    if isinstance(schema, StructType):
        element_schema = StructType([*schema, StructField(_SEAL, StringType())])
        value = when(
            value.isNotNull(), struct(*(value[n].alias(n) for n in schema.names))
        )
    envelope_schema = (
        StructType().add(_SEAL, ArrayType(element_schema)).add(_MALFORMED, "string")
    )
    envelope_json = concat(lit(f'{{"{_SEAL}":['), text, lit(f',{{"{_SEAL}":""}}]}}'))
    is_valid = (
        envelope[_MALFORMED].isNull()
        & (size(envelope[_SEAL]) == 2)
        & sentinel.isNotNull()
    )
    if any(_iter_string_fields(schema)) and not raw_strings:
        df = df.withColumn(
            "_suspect", evaluate_once(_parse_variants_if_ambiguous(text, schema))
        )
        # A value that fails variant parsing, such as an object with duplicate keys, is not a string.
        mismatch_sql = f"_suspect.{_MALFORMED} IS NOT NULL OR {_string_type_mismatch_sql('_suspect', schema)}"
        is_valid &= expr(f"_suspect IS NULL OR NOT ({mismatch_sql})")
    parsed = from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)
    return (
        df.withColumn(output_column, evaluate_once(parsed))
        .withColumn(output_column, evaluate_once(when(is_valid, value)))
        .drop("_suspect")
    )


def _parse_variants_if_ambiguous(text: Column, schema: StructType) -> Column:
    """Parse `text` with string fields as variants if any of them may hold a non-string value."""
    names_pattern = "|".join(map(re.escape, sorted(set(_iter_string_fields(schema)))))
    is_ambiguous = text.rlike(rf'"(?:{names_pattern})"\s*+:\s*+[^"n]') | (
        text.contains("\\") & text.rlike(_ESCAPED_NAME_PATTERN)
    )
    variant_schema = _strings_as_variants(schema).add(_MALFORMED, "string")
    return when(is_ambiguous, from_json(text, variant_schema, _STRICT_JSON_OPTIONS))


def _iter_string_fields(data_type: DataType, name: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_fields(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_fields(data_type.elementType, name)
    elif isinstance(data_type, StringType):
        yield name


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _string_type_mismatch_sql(path: str, data_type: DataType) -> str:
    """Build a non-nullable SQL predicate that detects non-string variants in string fields."""
    if isinstance(data_type, StructType):
        predicates = (
            _string_type_mismatch_sql(f"{path}.`{f.name}`", f.dataType)
            for f in data_type
        )
        return " OR ".join(["false", *predicates])
    if isinstance(data_type, ArrayType):
        element_predicate = _string_type_mismatch_sql("element", data_type.elementType)
        return f"exists({path}, element -> {element_predicate}) IS TRUE"
    if isinstance(data_type, StringType):
        return f"(schema_of_variant({path}) IN ('STRING', 'VOID')) IS FALSE"
    return "false"
