"""JSON encoding and decoding functions.

Spark's parser stops after the first value and ignores trailing content. The decoders here parse
`[<text>,<sentinel>]` instead, so the input is valid only if it is exactly one value. The sentinel is
randomly generated per process, so input cannot spoof it. No decoder limits the input size.

All decoders accept standard JSON plus unquoted NaN and infinities as numbers, matching the output
of `encode_object`. With `strict`, only standard JSON is accepted.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform_values,
    when,
)

from txnlake.functions.evaluation import evaluate_once
from txnlake.functions.numbers import is_finite
from txnlake.schema import FIELD_TYPES, to_ddl

_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_OPEN_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+'
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def encode_object(field_types: Mapping[str, str] = FIELD_TYPES) -> Column:
    """Serialize the given columns as a single line of ASCII JSON, including null fields.

    NaN and infinities are written unquoted to distinguish them from strings.
    """
    text = to_json(struct(*field_types), _WRITE_OPTIONS)
    double_cols = [
        name for name, data_type in field_types.items() if data_type == "double"
    ]
    quoted_pattern = rf'([{{,]"(?:{"|".join(double_cols)})":)"(NaN|-?Infinity)"'
    all_finite = is_finite(sum((col(name) for name in double_cols), lit(0.0)))
    return when(all_finite, text).otherwise(
        regexp_replace(text, quoted_pattern, "$1$2")
    )


def is_json(text: Column, strict: bool = False) -> Column:
    """Check whether the text is exactly one JSON value."""
    values = _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string", strict)
    return array_position(values, _END_SENTINEL).eqNullSafe(2)


def with_parsed_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    field_types: Mapping[str, str] = FIELD_TYPES,
    strict: bool = False,
    json_flag: str | None = None,
) -> DataFrame:
    """Parse the given top-level keys into a struct column, null unless the text is one JSON object.

    Missing keys and type mismatches produce null fields; numbers in string fields become strings.
    If `json_flag` is set, a column with that name indicates whether the text is valid JSON.
    """
    parsed, sentinel = (get("_values", index) for index in (0, 1))
    fields = [
        (
            _null_if_quoted(parsed[key], key, text)
            if data_type == "double"
            else parsed[key]
        ).alias(key)
        for key, data_type in field_types.items()
    ]
    # Spark parses a malformed field as null and continues, so rows with nulls need revalidation.
    has_all_fields = expr(
        " AND ".join(f"get(_values, 0).{key} IS NOT NULL" for key in field_types)
    )
    is_object = sentinel[_END_SENTINEL] & parsed.isNotNull() & (size("_values") == 2)
    is_valid_json = (is_object & has_all_fields).eqNullSafe(True) | is_json(
        text, strict
    )
    element_type = f"struct<{to_ddl(field_types)}, {_END_SENTINEL} boolean>"
    parsed_df = (
        df.withColumn(
            "_values",
            _parse_with_sentinel(
                text, f'{{"{_END_SENTINEL}":true}}', element_type, strict
            ),
        )
        .withColumn("_is_json", evaluate_once(is_valid_json))
        .withColumn(
            output_col,
            evaluate_once(when(is_object & col("_is_json"), struct(*fields))),
        )
    )
    if json_flag:
        parsed_df = parsed_df.withColumnRenamed("_is_json", json_flag)
    return parsed_df.drop("_values", "_is_json")


def get_field_types(text: Column) -> Column:
    """Map each key of a JSON object to its JSON type. Return null if the text is not an object."""

    def infer_json_type(_key: Column, value: Column) -> Column:
        type_names = {
            "": "string",
            "{": "object",
            "[": "array",
            "t": "boolean",
            "f": "boolean",
        }
        type_by_prefix = create_map(
            *(lit(item) for pair in type_names.items() for item in pair)
        )
        json_type = when(value.isNull(), "null").otherwise(
            type_by_prefix[left(value, lit(1))]
        )
        return coalesce(json_type, lit("number"))

    # Parsing values as strings drops the quotes, so empty the string values first to identify them.
    masked = regexp_replace(
        text, rf'({_OPEN_STRING_PATTERN}"\s*+:)|{_OPEN_STRING_PATTERN}(")', "$1$2$2"
    )
    values = from_json(masked, "map<string, string>")
    return when(is_json(text), transform_values(values, infer_json_type))


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"(?U)\S")


def _parse_with_sentinel(
    text: Column, sentinel: str, element_type: str, strict: bool
) -> Column:
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(not strict).lower(),
    }
    wrapped = concat(lit("["), text, lit(f",{sentinel}]"))
    return from_json(wrapped, f"array<{element_type}>", options)


def _null_if_quoted(number: Column, key: str, text: Column) -> Column:
    """Null out quoted "NaN" and "Infinity", which Spark parses as numbers, unlike other strings."""
    return when(is_finite(number) | ~text.rlike(rf'"{key}"\s*:\s*"'), number)
