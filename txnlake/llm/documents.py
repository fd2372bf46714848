"""Shared helpers for operators on document DataFrames."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

# Documents are keyed by id and text hash. The hash distinguishes different texts with the same id.
KEY_COLUMNS = ["doc_id", "variant"]


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def build_key_columns() -> list[Column]:
    """Build the column expressions for `KEY_COLUMNS`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and text of rows with a non-null `doc_id`."""
    return docs.filter(col("doc_id").isNotNull()).select(
        *build_key_columns(), text().alias("text")
    )


def join_on_document_key(
    docs: DataFrame, lookup: DataFrame, col_name: str
) -> DataFrame:
    """Left join `col_name` from `lookup`, which must have at most one row per document key.

    A shuffle hash join with `lookup` as the build side avoids sorting the texts.
    """
    *join_keys, temp_col = (
        f"{column}_{uuid.uuid4().hex}" for column in (*KEY_COLUMNS, col_name)
    )
    lookup = (
        lookup.select(*KEY_COLUMNS, col_name)
        .toDF(*join_keys, temp_col)
        .hint("shuffle_hash")
    )
    joined = docs.withColumns(dict(zip(join_keys, build_key_columns()))).join(
        lookup, join_keys, "left"
    )
    return joined.withColumn(col_name, col(temp_col)).drop(*join_keys, temp_col)


def nest_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct, so columns added by an operator cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def unnest_rows(nested: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Undo `nest_rows`. If `new_text` is given, replace `text` and update `n_chars` if present."""
    if new_text is None:
        return nested.select("row.*")
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    field_names = nested.schema["row"].dataType.names
    columns = (
        overrides.get(name, col("row")[name]).alias(name) for name in field_names
    )
    return nested.withColumn("text", new_text).select(*columns)
