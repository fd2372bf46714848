"""Small edge-case input tables for tests. All data, including the malformed text, is synthetic."""

import json
import math
import random

import pyarrow.parquet as pq

from tests.helpers import (
    DAY1,
    DAY2,
    DAY3,
    make_arrow_table,
    at,
    line,
    make_messages,
    processed,
    raw,
    make_transaction,
)
from txnlake.queries.inputs import SCHEMAS
from txnlake.schema import FIELDS

EDGE_CASE_STRINGS = [
    "US",
    "us",
    " US ",
    "",
    "NA",
    'a,"b"',
    "x\\y",
    "two\nlines",
    "é",
    "e\u0301",
    "\uff5e",
    "😀",
]
VALID_TIMESTAMPS = [
    DAY1,
    f"{DAY1} 23:59:59.999999",
    f"{DAY2}T01:00:00+05:30",
    f"{DAY1}T20:00:00-07:00",
    f"{DAY2}T00:00:00Z",
    "2026-03-08T02:30:00",
    "1969-12-31T23:59:59.5Z",
]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2026-02-30",
    f"{DAY1}T24:00:00",
    f"{DAY1}T10:00",
    "1780654321",
]
CSV_HEADER = ",".join(FIELDS)
CSV_ROW = f"f1,{DAY3}T08:00:00Z,c1,12.5,USD,2,card,US"

MALFORMED_JSON = [
    line()[:-1],
    line() + " junk",
    line() + line("t2"),
    line() + "]",
    line() + "," + line("t2"),
    line().replace('"', "'"),
    "upload interrupted",
]
NON_OBJECT_JSON = ["7", "null", '"text"', "[]", f"[{line()}]"]
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    line("n1", amount="1.5"),
    line("n2", amount="NaN"),
    line("n3", amount={"value": 1}),
    line("n4", item_count=2.0),
    line("n5", item_count="2"),
    line("n6", item_count=True),
    line("n7", item_count=2**31),
    line(77, customer_id=1001, amount=7),
    line("n9", Country="IN", device={"country": "ZZ"}, note="x" * 30_000),
    line("n10", country=None, event_time=20260601),
    json.dumps(make_transaction("n11", customer_id="a\u2028b 😀"), ensure_ascii=False),
    "  " + line("n12").replace("country", "c\\u006funtry") + "\t",
]


def _generate_transactions(seed, count, day):
    """Generate transactions of both classes with edge-case strings and a hot guest customer key."""
    rng = random.Random(seed)
    return [
        make_transaction(
            f"{seed}-{i}",
            event_time=f"{day}T{rng.randrange(24):02}:{rng.choice(['00', '30'])}:00Z",
            customer_id=rng.choice(["guest"] * 6 + EDGE_CASE_STRINGS),
            amount=round(rng.lognormvariate(4.8, 0.8), rng.choice([2, 3])),
            currency=rng.choice(["USD", "EUR"]),
            item_count=rng.randint(1, 4),
            payment_method=rng.choice(["card", "card", "gift,card", ""]),
            country=rng.choice(EDGE_CASE_STRINGS),
        )
        for i in range(count)
    ]


def raw_transactions():
    rows = [
        raw(f"time{n}", event_time=text)
        for n, text in enumerate(VALID_TIMESTAMPS + INVALID_TIMESTAMPS)
    ]
    rows += [raw("null") | {name: None} for name in FIELDS]
    rows += [raw("bad", amount=amount) for amount in (-0.01, math.nan, -math.inf, 5.0)]
    rows += [raw(f"items{n}", item_count=n) for n in (-1, 0, 2**31 - 2, 2**31 - 1)]
    rows += [raw(text) for text in EDGE_CASE_STRINGS] + [raw("loop")] * 40
    rows += [raw("twin", source=source) for source in ("kafka", "files", "api")]
    rows += [raw("amended", amount=amount, source="files") for amount in (3.0, 2.0)]
    rows += [
        raw("amended", amount=4.0),
        raw("amended", ingest_dt=DAY3, event_time=DAY3),
    ]
    rows += [raw("moves", ingest_dt=DAY3, event_time=DAY3, amount=999999.0)]
    rows += [raw(**row) for row in _generate_transactions("r1", 40, DAY1)]
    rows += [
        raw(**row, ingest_dt=DAY3, source="kafka")
        for row in _generate_transactions("r2", 40, DAY2)
    ]
    for i, override in enumerate(
        [
            {"amount": 0.0},
            {"amount": math.inf},
            {"currency": "usd"},
            {"amount": 1e6},
            {},
        ]
    ):
        rows.append(raw(f"offender{i}", ingest_dt=DAY2, **override))
    return [*rows, raw(None, ingest_dt="2026-05-30", source="")]


def raw_lines():
    well_formed_lines = [
        line(f"time{n}", event_time=text)
        for n, text in enumerate(VALID_TIMESTAMPS + INVALID_TIMESTAMPS)
    ]
    files = [
        (DAY1, "api", [*well_formed_lines, "", " \t", *well_formed_lines[:2]]),
        (DAY1, "api", MALFORMED_JSON + NON_OBJECT_JSON),
        (DAY1, "kafka", EDGE_CASE_JSON_OBJECTS),
        (DAY1, "files", [" "]),
        (DAY2, "files", [line(), line("t2", currency="XYZ")]),
        (DAY3, "files", ["nothing usable"]),
        ("2026-06-04", "files", [""]),
    ]
    return [
        {
            "file_id": file_id,
            "line_no": n,
            "ingest_dt": day,
            "source": source,
            "line_text": text,
        }
        for file_id, (day, source, lines) in enumerate(files)
        for n, text in enumerate(lines, start=1)
    ]


def topic_messages():
    payloads = [
        None,
        "",
        " ",
        b"\xff\xfe",
        line("latin").encode().replace(b"US", b"\xe9"),
    ]
    payloads += (
        MALFORMED_JSON + NON_OBJECT_JSON + EDGE_CASE_JSON_OBJECTS + [line("loop")] * 20
    )
    payloads += [
        line(f"time{n}", event_time=text)
        for n, text in enumerate(VALID_TIMESTAMPS + INVALID_TIMESTAMPS)
    ]
    payloads += [
        json.dumps(make_transaction("spaced"), indent=2).replace("\n", "\r\n"),
        line("moves"),
    ]
    payloads += [
        line("blocked", event_time="2026-05-20", currency="XYZ"),
        line("blocked"),
    ]
    on_time_payloads = [
        json.dumps(row) for row in _generate_transactions("m", 30, DAY1)
    ] + [line("loop")]
    return [
        *make_messages(payloads),
        *make_messages(on_time_payloads, 1000, f"{DAY1}T23:59:59.999999"),
        *make_messages([line("at-midnight")], 2000, f"{DAY2}T00:00:00"),
    ]


def api_responses():
    valid_rows = _generate_transactions("a", 30, DAY3)
    coercible_row = make_transaction(
        "coerced", amount=" 1e2 ", item_count=2.7, customer_id=5, country=None
    )
    bodies = [
        {"page": {"data": 1}, "data": valid_rows},
        [
            coercible_row,
            make_transaction("flags", amount=True, item_count=" +3 "),
            5,
            None,
            [make_transaction("nested")],
        ],
        [],
        {"data": []},
        {"data": None},
        {"data": make_transaction()},
        {"Data": valid_rows},
        "text",
        None,
        *(
            [make_transaction("lost"), make_transaction(amount=invalid)]
            for invalid in ("NaN", "1d", "", None, [1])
        ),
        *(
            [make_transaction("lost"), make_transaction(item_count=invalid)]
            for invalid in ("2.7", "true", None)
        ),
        [make_transaction("lost"), {"Amount": 1}],
    ]
    responses = [(200, json.dumps(body, indent=1)) for body in bodies]
    responses += [(status, f"[{line('status')}]") for status in (None, 399, 400, 503)]
    responses += [
        (200, body) for body in (None, "", "<html>", f"[{line()}", f"[{line()}] []")
    ]
    fetch_metadata = {
        "ingest_dt": DAY3,
        "url": "https://shop.example/",
        "fetched_at": at(DAY3),
    }
    return [
        fetch_metadata | {"fetch_id": fetch_id, "http_status": status, "body": body}
        for fetch_id, (status, body) in enumerate(responses)
    ]


def batch_files():
    quoted_row = f'"q1",{DAY3},"say ""hi"",\r\n\nok\\", 7.5 ,USD,"3",5" disk,""'
    drops = [
        {
            "csv": f"\r\n{CSV_HEADER}\r\n{CSV_ROW}\r\n\r\n{quoted_row}\r\n",
            "jsonl": f"\n{line('j1')}\r\n \n",
        },
        {
            "csv": f"note,{','.join(FIELDS[::-1])}\n\"{'x' * 30_000}\",NA,,1,EUR,.5,😀,{DAY3},f2"
        },
        {
            "csv": f"{CSV_HEADER}\n{CSV_ROW},surplus\n{CSV_ROW.removesuffix(',card,US')}\n"
        },
        {"csv": f"{CSV_HEADER.upper()}\n{CSV_ROW}\n", "jsonl": line("lost")},
        {"csv": f"{CSV_HEADER.removesuffix(',country')}\n{CSV_ROW}\n"},
        {"csv": CSV_HEADER.upper(), "jsonl": line("j2", amount="3", item_count=True)},
        {"csv": "", "jsonl": ""},
        {"csv": f"{CSV_HEADER}\n \n"},
        *(
            {"csv": f"{CSV_HEADER}\n{CSV_ROW.replace('12.5', invalid)}"}
            for invalid in ("inf", "0x1p3", "")
        ),
        *(
            {"csv": f"{CSV_HEADER}\n{CSV_ROW.replace(',2,', invalid)}"}
            for invalid in (",2.7,", f",{2**31},")
        ),
        *(
            {"csv": f"{CSV_HEADER}\n{CSV_ROW}", "jsonl": text}
            for text in MALFORMED_JSON + NON_OBJECT_JSON
        ),
        *({"jsonl": text} for text in EDGE_CASE_JSON_OBJECTS),
    ]
    files = [
        (drop_id, *file) for drop_id, drop in enumerate(drops) for file in drop.items()
    ]
    return [
        {
            "file_id": n,
            "drop_id": drop_id,
            "ingest_dt": DAY3,
            "file_format": file_format,
            "file_text": text,
        }
        for n, (drop_id, file_format, text) in enumerate(files)
    ]


def processed_history():
    def make_batch(ingest_dt, ingest_ts, rows):
        return [
            processed(**row, ingest_dt=ingest_dt, ingest_ts=at(ingest_ts))
            for row in rows
        ]

    initial_rows = _generate_transactions("h1", 40, "2026-05-29")
    updated_rows = [row | {"amount": row["amount"] + 1} for row in initial_rows[5:]]
    return [
        *make_batch("2026-05-29", "2026-05-30T00:10:00", initial_rows),
        *make_batch(
            "2026-05-29",
            "2026-05-30T00:10:00",
            [make_transaction("moves", event_time="2026-05-01")],
        ),
        *make_batch(
            "2026-05-30",
            "2026-05-31T00:10:00",
            [make_transaction("small", event_time="2026-05-30")],
        ),
        *make_batch(
            "2026-05-31",
            f"{DAY1}T00:10:00",
            _generate_transactions("h2", 40, "2026-05-31") + initial_rows[:3],
        ),
        *make_batch(DAY1, f"{DAY2}T00:10:00", _generate_transactions("h3", 25, DAY1)),
        *make_batch(
            DAY1,
            f"{DAY2}T00:10:00",
            [make_transaction("replaced", event_time="2026-05-23")],
        ),
        *make_batch("2026-05-29", f"{DAY2}T09:00:00.999999", updated_rows),
    ]


def score_requests():
    overrides = [
        {"amount": x} for x in (None, -1.0, 0.0, math.nan, math.inf, 1e300, 200.0)
    ]
    overrides += [{"item_count": n} for n in (None, 0, 2**31 - 1)]
    overrides += [{"payment_method": None, "country": None}, {"payment_method": "new"}]
    timestamps = [
        "2026-05-29",
        "2026-05-30T00:09:59",
        "2026-05-30T00:10:00",
        "2026-05-31T12:00:00",
    ]
    timestamps += [f"{DAY2}T05:00:00", f"{DAY2}T10:00:00", "2027-01-01"]
    rows = [
        make_transaction(**override) for override in overrides
    ] + _generate_transactions("q", 42, DAY1)
    return [
        row | {"request_id": i, "received_at": at(timestamps[i % len(timestamps)])}
        for i, row in enumerate(rows)
    ]


def contract_rules():
    rules = [
        ("sound", "row_count", None, None, None, None),
        ("sound", "between", "item_count", -1.0, None, None),
        ("strict", "row_count", None, 5.0, 42.0, None),
        ("strict", "not_null", "amount", None, None, None),
        ("strict", "not_null", "amount", None, None, None),
        ("strict", "between", "amount", None, None, None),
        ("strict", "between", "amount", 0.01, 200.0, None),
        ("strict", "in_set", "currency", None, None, ["USD", None, "EUR", "USD"]),
        ("strict", "in_set", "country", None, None, []),
        ("senseless", "matches", "country", None, None, None),
        ("senseless", "not_null", "Country", None, None, None),
        ("senseless", "not_null", "source", None, None, None),
        ("senseless", "between", "country", 0.0, 1.0, None),
        ("senseless", "in_set", "amount", None, None, ["1"]),
        ("senseless", "in_set", "country", None, None, None),
    ]
    columns = (
        "contract_name",
        "kind",
        "field_name",
        "min_value",
        "max_value",
        "allowed",
    )
    return [dict(zip(columns, rule), rule_id=i) for i, rule in enumerate(rules)]


TABLES = (
    raw_transactions,
    raw_lines,
    topic_messages,
    api_responses,
    batch_files,
    processed_history,
    score_requests,
    contract_rules,
)


def write_table(output_dir, name, rows):
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
    )


def write_odd_tables(output_dir):
    for build_rows in TABLES:
        write_table(output_dir, build_rows.__name__, build_rows())


def write_empty_tables(output_dir):
    for name in SCHEMAS:
        write_table(output_dir, name, [])
