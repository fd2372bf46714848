"""Parse transactions from columns containing JSON, CSV or REST response bodies.

There are two parsing modes. The raw zone is parsed *leniently*: values that don't match the schema
become null. Deliveries are parsed *strictly*: every record must have all eight keys and two
parseable numbers. Otherwise, its `error` is set and all eight fields are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    rtrim,
    size,
    split,
    transform,
    when,
    zip_with,
)

from txnlake.functions.csv_text import split_fields, split_records
from txnlake.functions.evaluation import evaluate_once
from txnlake.functions.json_text import is_blank, is_json, is_string, with_parsed_object
from txnlake.functions.numbers import parse_number
from txnlake.schema import FIELD_TYPES, FIELDS, TEXT_FIELDS

MALFORMED = "malformed"
_NUMBER_TYPES = {
    name: dtype for name, dtype in FIELD_TYPES.items() if name not in TEXT_FIELDS
}
# Parse numeric fields as variants first, because 2.7 is a valid item count but "2.7" is not.
_UNCOERCED_FIELD_TYPES = FIELD_TYPES | dict.fromkeys(_NUMBER_TYPES, "variant")
_STRING_WITH_BRACE = r'"(?:\{|\\u007[bB])'


def parse_json_lenient(
    lines_df: DataFrame, json_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse `json_col` into the eight transaction fields, passing through the `keep` columns.

    All eight fields are null unless the value is a single JSON object.
    """
    return with_parsed_object(lines_df, "_record", col(json_col)).select(
        "_record.*", *keep
    )


def with_string_keys(
    lines_df: DataFrame, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Extract each of the top-level JSON `keys` into a column. Non-string values become null."""
    parsed_df = with_parsed_object(
        lines_df, "_record", col(json_col), dict.fromkeys(keys, "variant")
    )
    values = {key: col("_record")[key] for key in keys}
    strings = {
        key: when(is_string(value), value.cast("string"))
        for key, value in values.items()
    }
    return parsed_df.withColumns(strings).drop("_record")


def parse_jsonl_records(files_df: DataFrame) -> DataFrame:
    """Strictly parse each non-blank line of `file_text` into a row with `line_no` and `line_text`."""
    keep = [name for name in files_df.columns if name != "file_text"]
    lines_df = (
        files_df.select(
            *keep, posexplode(split("file_text", "\n")).alias("_index", "line_text")
        )
        .filter(~is_blank(col("line_text")))
        .select(
            *keep,
            (col("_index") + 1).cast("bigint").alias("line_no"),
            rtrim("line_text", lit("\r")).alias("line_text"),
        )
    )
    return _parse_json_strict(lines_df, col("line_text"), lines_df.columns)


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Strictly parse each CSV record in `file_text`, mapping columns by that file's header.

    Extra columns and fields are ignored, and missing trailing fields become empty strings.
    """
    keep = [name for name in files_df.columns if name != "file_text"]
    header = col("_header")
    records = col("_records")
    # For duplicate column names, use the last occurrence.
    positions = [
        size(header) - array_position(reverse(header), name) for name in FIELDS
    ]
    records_df = (
        files_df.select(
            *keep, evaluate_once(split_records(col("file_text"))).alias("_records")
        )
        .withColumn("_header", evaluate_once(split_fields(get(records, 0))))
        .withColumns(
            {
                "_positions": array(*positions).cast("array<int>"),
                "_missing": array_join(array_except(lit(sorted(FIELDS)), header), ","),
            }
        )
        .withColumn("line_text", explode(F.slice(records, 2, size(records))))
        .withColumn("_fields", evaluate_once(split_fields(col("line_text"))))
    )
    values = {
        name: expr(f"coalesce(get(_fields, _positions[{index}]), '')")
        for index, name in enumerate(FIELDS)
    }
    values |= {
        name: parse_number(values[name], dtype) for name, dtype in _NUMBER_TYPES.items()
    }
    return _validate_records(
        records_df, [*keep, "line_text"], values, col("_missing"), malformed=lit(False)
    )


def parse_response_elements(responses_df: DataFrame) -> DataFrame:
    """Explode each REST response's array into one strictly parsed row per element.

    The array is either the body itself or its top-level `data` field. `element_no` is zero-based,
    and non-object elements get the error "malformed". A response without elements yields one row
    with a null `element_no`. Its `fault` is "http", "malformed", "shape", or null for an empty array.
    """
    keep = ["fetch_id", "ingest_dt"]
    is_success = coalesce(col("http_status") < 400, lit(False))
    # Extracting elements as text unquotes JSON strings, which could then be mistaken for objects.
    string_flags = transform(_extract_response_array("variant"), is_string)
    flags_if_ambiguous = when(
        col("_body").rlike(_STRING_WITH_BRACE), string_flags
    ).otherwise(array())
    objects = zip_with(
        _extract_response_array("string"),
        flags_if_ambiguous,
        lambda text, was_quoted: when(
            text.startswith("{") & ~was_quoted.eqNullSafe(True), text
        ),
    )
    response_error = (
        when(~is_success, "http")
        .when(col("_body").isNull(), MALFORMED)
        .when(col("_elements").isNull(), "shape")
    )
    is_valid_response = is_success & is_json(col("body"), strict=True)
    elements_df = (
        responses_df.withColumn(
            "_body", evaluate_once(when(is_valid_response, col("body")))
        )
        .withColumn("_elements", evaluate_once(objects))
        .withColumn("fault", response_error)
        .select(
            *keep, "fault", posexplode_outer("_elements").alias("element_no", "_text")
        )
    )
    return _parse_json_strict(elements_df, col("_text"), [*keep, "fault", "element_no"])


def parse_response_records(responses_df: DataFrame) -> DataFrame:
    """Return one strictly parsed row per JSON object, or one error row if a response has no array."""
    is_object = ~col("error").eqNullSafe(MALFORMED)
    return (
        parse_response_elements(responses_df)
        .filter(is_object | col("fault").isNotNull())
        .select(
            "fetch_id", "ingest_dt", *FIELDS, coalesce("fault", "error").alias("error")
        )
    )


def audit_responses(responses_df: DataFrame) -> DataFrame:
    """Report each fetch's validation outcome and its total, skipped and invalid element counts."""
    count_conditions = {
        "elements": lit(True),
        "skipped": col("error") == MALFORMED,
        "invalid": col("error") != MALFORMED,
    }
    is_element = col("element_no").isNotNull()
    outcome = coalesce("fault", when(col("invalid") > 0, "record").otherwise("ok"))
    return (
        parse_response_elements(responses_df)
        .groupBy("fetch_id", "fault")
        .agg(
            *(
                count_if(is_element & condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select(
            "fetch_id",
            outcome.alias("outcome"),
            *(
                when(col("fault").isNull(), col(name)).alias(name)
                for name in count_conditions
            ),
        )
    )


def _extract_response_array(element_type: str) -> Column:
    """Return the top-level or `data` array of `_body`, else null. `_body` must be valid JSON."""
    body = col("_body")
    envelope = when(body.rlike(r"\A\s*+\["), concat(lit('{"data":'), body, lit("}")))
    return from_json(envelope.otherwise(body), f"data array<{element_type}>")["data"]


def _parse_json_strict(
    df: DataFrame, json_col: Column, keep: Sequence[str]
) -> DataFrame:
    """Parse and validate each row's JSON string as a transaction."""
    df = with_parsed_object(
        df, "_record", json_col, _UNCOERCED_FIELD_TYPES, strict=True
    )
    values = {name: col(f"_record.{name}") for name in FIELDS}
    for name, dtype in _NUMBER_TYPES.items():
        value = values[name]
        parsed_number = parse_number(value.cast("string"), dtype)
        values[name] = when(is_string(value), parsed_number).otherwise(
            value.try_cast(dtype)
        )
    # A null field is either an explicit null, which counts as present, or a missing key. Only
    # records with a null field need their keys checked.
    has_null = expr(" OR ".join(f"_record.{name} IS NULL" for name in FIELDS))
    missing_fields = array_join(
        array_except(lit(sorted(FIELDS)), json_object_keys(json_col)), ","
    )
    return _validate_records(
        df, keep, values, when(has_null, missing_fields), col("_record").isNull()
    )


def _validate_records(
    df: DataFrame,
    keep: Sequence[str],
    values: Mapping[str, Column],
    missing_fields: Column,
    malformed: Column,
) -> DataFrame:
    """Return the `keep` columns, the eight fields and each record's first validation error.

    `missing_fields` holds a comma-separated string of field names.
    """
    error = coalesce(
        when(col("_malformed"), MALFORMED),
        when(col("_missing") != "", concat(lit("missing:"), "_missing")),
        *(when(col(name).isNull(), name) for name in _NUMBER_TYPES),
    )
    return (
        df.withColumns({**values, "_missing": missing_fields, "_malformed": malformed})
        .withColumn("error", evaluate_once(error))
        .selectExpr(
            *keep, *(f"if(error IS NULL, {f}, NULL) AS {f}" for f in FIELDS), "error"
        )
    )
