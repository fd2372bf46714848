"""Brute-force reference implementations using Python's own JSON, CSV, date and decimal handling."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from tests.helpers import at
from txnlake.schema import FIELDS, TEXT_FIELDS

INVALID_JSON = object()
NULL_RECORD = dict.fromkeys(FIELDS)


def group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def try_parse_json(text):
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return INVALID_JSON


def try_parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    try:
        return at(text) if re.fullmatch(pattern, text) else None
    except (TypeError, ValueError):
        return None


def extract_text_fields(record):
    return {
        name: None if record.get(name) is None else str(record[name])
        for name in TEXT_FIELDS
    }


def coerce_record_lenient(record):
    if not isinstance(record, dict):
        return NULL_RECORD
    amount = record.get("amount")
    count = record.get("item_count")
    return extract_text_fields(record) | {
        "amount": float(amount) if type(amount) in (int, float) else None,
        "item_count": (
            count if type(count) is int and -(2**31) <= count < 2**31 else None
        ),
    }


def coerce_record_strict(record):
    if not isinstance(record, dict):
        return NULL_RECORD | {"error": "malformed"}
    if missing_fields := sorted(name for name in FIELDS if name not in record):
        return NULL_RECORD | {"error": "missing:" + ",".join(missing_fields)}
    numeric_fields = {}
    for name, field_type in (("amount", float), ("item_count", int)):
        try:
            numeric_fields[name] = field_type(record[name])
        except (TypeError, ValueError):
            return NULL_RECORD | {"error": name}
        if isinstance(record[name], str) and re.search(r"[^\d\s.eE+-]", record[name]):
            return NULL_RECORD | {"error": name}
    if not -(2**31) <= numeric_fields["item_count"] < 2**31:
        return NULL_RECORD | {"error": "item_count"}
    return extract_text_fields(record) | numeric_fields | {"error": None}


def csv_records(text):
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return [
        coerce_record_strict(dict(zip(header, row + [""] * len(header))))
        for row in rows
    ]


def jsonl_records(text):
    lines = enumerate(text.split("\n"), start=1)
    return [
        coerce_record_strict(try_parse_json(line)) | {"line_no": line_no}
        for line_no, line in lines
        if line.strip()
    ]


def parse_response_records(response):
    body = try_parse_json(response["body"])
    elements = body.get("data") if isinstance(body, dict) else body
    if (response["http_status"] or 400) >= 400:
        return [{"error": "http"}]
    if not isinstance(elements, list):
        return [{"error": "malformed" if body is INVALID_JSON else "shape"}]
    return [
        coerce_record_strict(element)
        for element in elements
        if isinstance(element, dict)
    ]


def parse_api_deliveries(responses):
    return {
        ("api", row["fetch_id"], row["ingest_dt"]): parse_response_records(row)
        for row in responses
    }


def parse_file_deliveries(files):
    parsers = {"csv": csv_records, "jsonl": jsonl_records}
    return {
        ("files", *key): [
            row
            for f in delivery_files
            for row in parsers[f["file_format"]](f["file_text"])
        ]
        for key, delivery_files in group(files, "drop_id", "ingest_dt").items()
    }


def ingest_deliveries(deliveries):
    return [
        {name: record[name] for name in FIELDS}
        | {"ingest_dt": ingest_dt, "source": source}
        for (source, _, ingest_dt), records in deliveries.items()
        if not any(record["error"] for record in records)
        for record in records
    ]


def ingest_responses(responses):
    return ingest_deliveries(parse_api_deliveries(responses))


def ingest_files(files):
    return ingest_deliveries(parse_file_deliveries(files))


def ingest_messages(messages):
    """Return `(payload, partition_date)` for each message whose payload is a JSON object."""
    records = []
    for message in messages:
        if isinstance(payload := try_parse_json(message["payload"]), dict):
            event_time = payload.get("event_time")
            partition_date = (
                event_time[:10]
                if try_parse_timestamp(event_time)
                else message["broker_ts"].date().isoformat()
            )
            records.append((payload, partition_date))
    return records


def clean_rows(rows):
    return [
        row | {"event_ts": event_ts, "dt": event_ts.date().isoformat()}
        for row in rows
        if all(row[name] is not None for name in FIELDS)
        and (event_ts := try_parse_timestamp(row["event_time"]))
        and row["amount"] >= 0
        and row["item_count"] >= 1
    ]


def clean_messages(messages):
    return clean_rows(
        message | coerce_record_lenient(try_parse_json(message["payload"]))
        for message in messages
    )


def deduplicate_keep_earliest(rows, *keys):
    return [
        min(duplicates, key=lambda row: [row[name] for name in ("event_ts", *FIELDS)])
        for duplicates in group(rows, *keys).values()
    ]


def conforms(row):
    return (
        row["currency"] in ("USD", "EUR", "GBP", "JPY")
        and 0.01 <= row["amount"] <= 999999
    )


def get_rows_from_valid_days(raw_rows):
    rows_by_day = group(
        deduplicate_keep_earliest(clean_rows(raw_rows), "ingest_dt", "transaction_id"),
        "ingest_dt",
    )
    return [
        row for rows in rows_by_day.values() if all(map(conforms, rows)) for row in rows
    ]


def aggregate_amounts(rows, divisor=1):
    unrounded_amounts = (Decimal(repr(row["amount"])) for row in rows)
    amounts = (
        amount.quantize(Decimal("1e-6"), ROUND_HALF_UP) for amount in unrounded_amounts
    )
    return float(
        (sum(amounts, Decimal(0)) / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def metrics(rows):
    keys = ("dt", "country", "payment_method")
    return [
        dict(zip(keys, key))
        | {
            "txn_count": len(group_rows),
            "total_amount": aggregate_amounts(group_rows),
            "avg_amount": aggregate_amounts(group_rows, len(group_rows)),
            "total_items": sum(row["item_count"] for row in group_rows),
        }
        for key, group_rows in group(rows, *keys).items()
    ]


def is_valid_request(row):
    fields = [
        row[name] for name in ("amount", "item_count", "payment_method", "country")
    ]
    return (
        None not in fields and 0 <= row["amount"] < math.inf and row["item_count"] >= 1
    )


def compute_labels(rows):
    return np.array([row["amount"] >= 200 for row in rows], dtype=float)


def fit_reference_model(rows, **options):
    """Fit the exact reference model, or return None unless both classes are present."""
    return DenseModel(rows, **options) if len(set(compute_labels(rows))) == 2 else None


class DenseModel:
    """L2-regularized logistic regression on a dense design matrix, fit by damped Newton steps."""

    def __init__(
        self,
        rows,
        numeric=("amount", "item_count"),
        categorical=("payment_method", "country"),
        c=1,
    ):
        self.rows, self.c = rows, c
        self.divisors = {
            name: np.std([row[name] for row in rows]) or 1.0 for name in numeric
        }
        self.seen = sorted(
            {(name, str(row[name])) for name in categorical for row in rows}
        )
        self.terms = [
            "intercept",
            *numeric,
            *(f"{name}={value}" for name, value in self.seen),
        ]
        self.x = self.design(rows)
        self.y = compute_labels(rows)
        self.penalty = np.array([0.0] + [1.0] * (len(self.terms) - 1))
        self.weights = np.zeros(len(self.terms))
        for _ in range(80):
            p = self.probability(self.x, self.weights)
            hessian = c * (self.x.T * (p * (1 - p))) @ self.x + np.diag(self.penalty)
            self.weights -= np.linalg.solve(hessian, self.gradient(self.weights)) / 2

    def design(self, rows):
        return np.array(
            [
                [1.0]
                + [row[name] / divisor for name, divisor in self.divisors.items()]
                + [float(str(row[name]) == value) for name, value in self.seen]
                for row in rows
            ]
        ).reshape(len(rows), len(self.terms))

    @staticmethod
    def probability(x, weights):
        return np.exp(-np.logaddexp(0, -(x @ weights)))

    def scores(self, rows):
        return self.probability(self.design(rows), self.weights)

    def losses(self, rows, weights):
        margins = self.design(rows) @ weights
        return np.logaddexp(0, margins) - compute_labels(rows) * margins

    def objective(self, weights):
        return (
            self.c * self.losses(self.rows, weights).sum()
            + self.penalty @ weights**2 / 2
        )

    def gradient(self, weights):
        residuals = self.probability(self.x, weights) - self.y
        return self.c * self.x.T @ residuals + self.penalty * weights
