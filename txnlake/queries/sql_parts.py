"""DuckDB SQL fragments shared by the `..._SQL` constants.

They deliberately reimplement the rules without using the library's constants, so that the tests
compare two independent implementations of each result.
"""

FIELD_LIST = "transaction_id, event_time, customer_id, amount, currency, item_count, payment_method, country"
FIELD_NAMES = FIELD_LIST.split(", ")
NUMERIC_FIELD_NAMES = ("amount", "item_count")

EVENT_TS_EXPR = r"""CASE
    WHEN NOT regexp_full_match(event_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        || '(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?') THEN NULL
    WHEN regexp_matches(event_time, '(Z|[+-]\d\d:\d\d)$')
        THEN make_timestamp(epoch_us(try_cast(event_time AS TIMESTAMPTZ)))
    ELSE try_cast(event_time AS TIMESTAMP) END"""
HAS_NULL = " OR ".join(f"{name} IS NULL" for name in FIELD_NAMES)
IS_VALID = (
    f"(NOT ({HAS_NULL}) AND event_ts IS NOT NULL"
    " AND amount >= 0 AND NOT isnan(amount) AND item_count >= 1)"
)
BAD_CURRENCY = "(currency NOT IN ('USD', 'EUR', 'GBP', 'JPY'))"
BAD_AMOUNT = "(amount NOT BETWEEN 0.01 AND 999999)"
IS_CONFORMING = f"NOT ({BAD_CURRENCY} OR {BAD_AMOUNT})"

AMOUNT_MICROS = "(try_cast(amount::VARCHAR AS DECIMAL(28, 6)) * 1000000)::HUGEINT"


def round_to_cents(micros: str, divisor: str = "1") -> str:
    """Build SQL that divides an amount in micros by `divisor` and rounds half-up to cents."""
    return f"((({micros}) + 5000 * {divisor}) // (10000 * {divisor}))::DOUBLE / 100"


_FINITE_MICROS_SUM = f"coalesce(sum({AMOUNT_MICROS}), 0)"
_INFINITE_AMOUNT_SUM = "sum(if(isinf(amount), amount, 0))"
AMOUNT_METRICS = f"""{round_to_cents(_FINITE_MICROS_SUM)} + {_INFINITE_AMOUNT_SUM} AS total_amount,
    {round_to_cents(_FINITE_MICROS_SUM, "count(*)")} + {_INFINITE_AMOUNT_SUM} AS avg_amount"""
METRIC_LIST = (
    f"count(*) AS txn_count, {AMOUNT_METRICS}, sum(item_count)::BIGINT AS total_items"
)


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def with_event_time_columns(relation: str) -> str:
    """Build a subquery that adds the `event_ts` and `dt` columns."""
    return f"(SELECT *, {EVENT_TS_EXPR} AS event_ts, event_ts::DATE::VARCHAR AS dt FROM {relation})"


def select_valid(relation: str) -> str:
    return f"(SELECT * FROM {with_event_time_columns(relation)} WHERE {IS_VALID})"


def select_clean(relation: str, dedup_keys: str = "ingest_dt, transaction_id") -> str:
    return f"""(SELECT * FROM {select_valid(relation)}
        QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY event_ts, {FIELD_LIST}) = 1)"""


def select_passing_days(clean_relation: str) -> str:
    return f"(SELECT * FROM {clean_relation} QUALIFY bool_and({IS_CONFORMING}) OVER (PARTITION BY ingest_dt))"


def select_metrics(
    relation: str, group_keys: str = "dt, country, payment_method"
) -> str:
    return f"SELECT {group_keys}, {METRIC_LIST} FROM {relation} GROUP BY {group_keys}"


def extract_json_string(key: str) -> str:
    """Build SQL that extracts a top-level value from the JSON in `doc`, or NULL if not a string."""
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def decoded(relation: str) -> str:
    """Build a subquery that leniently parses the eight transaction fields from the JSON in `doc`."""
    field_exprs = {name: f"doc ->> '$.{name}'" for name in FIELD_NAMES}
    for name, sql_type, json_types in (
        ("amount", "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'"),
        ("item_count", "INTEGER", "'BIGINT', 'UBIGINT'"),
    ):
        is_number = f"json_type(doc, '$.{name}') IN ({json_types})"
        field_exprs[name] = (
            f"CASE WHEN {is_number} THEN try_cast({field_exprs[name]} AS {sql_type}) END"
        )
    columns = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return f"(SELECT *, {columns} FROM {relation})"


VALID_RAW = select_valid("raw_transactions")
CLEAN_RAW = select_clean("raw_transactions")
CONFORMING_RAW = f"(SELECT * FROM {CLEAN_RAW} WHERE {IS_CONFORMING})"
PASSING_RAW = select_passing_days(CLEAN_RAW)
LATEST_HISTORY = """(SELECT * FROM processed_history
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC) = 1)"""

IS_NON_BLANK = r"regexp_matches(line_text, '\S')"
LINE_ROWS = decoded(
    f"(SELECT *, try_cast(line_text AS JSON) AS doc FROM raw_lines WHERE {IS_NON_BLANK})"
)

MESSAGE_DOCS = (
    "(SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM topic_messages)"
)
MESSAGE_ROWS = decoded(MESSAGE_DOCS)
_MESSAGE_KEYS = f"""(
    SELECT broker_ts, {extract_json_string("transaction_id")} AS transaction_id,
        {extract_json_string("event_time")} AS event_time
    FROM {MESSAGE_DOCS} WHERE json_type(doc) = 'OBJECT')"""
LANDED_MESSAGES = f"""(
    SELECT *, if(event_ts IS NULL, {to_utc("broker_ts")}::DATE::VARCHAR, event_time[:10]) AS ingest_dt
    FROM {with_event_time_columns(_MESSAGE_KEYS)})"""
