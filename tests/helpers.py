"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake import schema

DAY1 = "2026-06-01"
DAY2 = "2026-06-02"
DAY3 = "2026-06-03"


def make_transaction(transaction_id="t1", **overrides):
    """Build a valid transaction, using `overrides` to replace or add fields."""
    return {
        "transaction_id": transaction_id,
        "event_time": f"{DAY1}T10:00:00+00:00",
        "customer_id": "c1",
        "amount": 10.0,
        "currency": "USD",
        "item_count": 1,
        "payment_method": "card",
        "country": "US",
    } | overrides


def raw(transaction_id="t1", **overrides):
    return make_transaction(transaction_id, ingest_dt=DAY1, source="api") | overrides


def processed(transaction_id="t1", **overrides):
    row = (
        make_transaction(
            transaction_id, ingest_ts=at(f"{DAY2}T00:10:00"), ingest_dt=DAY1
        )
        | overrides
    )
    event_ts = at(row["event_time"])
    return row | {"event_ts": event_ts, "dt": event_ts.date().isoformat()}


def line(transaction_id="t1", **overrides):
    return json.dumps(make_transaction(transaction_id, **overrides))


def make_messages(payloads, first_offset=0, arrived=f"{DAY2}T12:00:00"):
    return [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "broker_ts": at(arrived),
            "payload": payload.encode() if isinstance(payload, str) else payload,
        }
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def at(text):
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def make_arrow_table(rows, schema_ddl):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema_ddl))
    )


def make_df(spark, rows, schema_ddl=schema.RAW):
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl))


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def files_under(path):
    """Return the non-hidden files under `path`. Spark's unique file names make rewrites visible."""
    files = (file for file in Path(path).rglob("*") if file.is_file())
    return {str(file.relative_to(path)) for file in files if file.name[0] not in "._"}


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to about twelve digits."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _normalize_row(row):
    return {
        name: at(value.isoformat()) if isinstance(value, datetime) else value
        for name, value in sorted(row.items())
    }


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-14)
    return actual == expected
