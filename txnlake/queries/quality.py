"""Data cleaning, data contract and feed quality queries."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import cleaning, raw_quality, requests, topic_quality
from txnlake.operators.contracts import STANDARD_CONTRACT, evaluate_declared_contracts
from txnlake.plans.quarantine import quarantine_rejects, store_days_with_quarantine
from txnlake.queries import sql_parts as sql
from txnlake.queries.inputs import create_lake, read
from txnlake.schema import FIELDS
from txnlake.session import collect_distinct_days


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid row for each transaction and landing day."""
    clean_df = cleaning.clean(read(spark, data_dir, "raw_transactions"))
    return clean_df.select(*FIELDS, "event_ts", "dt", "ingest_ts", "ingest_dt")


# Selects all columns except the processing timestamp, `ingest_ts`.
CLEAN_ROWS_SQL = (
    f"SELECT {sql.FIELD_LIST}, event_ts, dt, ingest_dt FROM {sql.CLEAN_RAW}"
)


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by cleaning and return them with their rejection reasons."""
    lake = create_lake(spark)
    quarantine_rejects(lake, read(spark, data_dir, "raw_transactions"))
    return lake.rejects.read()


_RAW_WITH_REJECTION_REASON = f"""(
    SELECT *, CASE
        WHEN {sql.HAS_NULL} THEN 'null_field'
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN amount < 0 OR isnan(amount) THEN 'bad_amount'
        WHEN item_count < 1 THEN 'bad_item_count'
        WHEN row_number() OVER (PARTITION BY ingest_dt, transaction_id, {sql.IS_VALID}
            ORDER BY event_ts, {sql.FIELD_LIST}, source) > 1 THEN 'duplicate' END AS reason
    FROM {sql.with_event_time_columns("raw_transactions")})"""
REJECTED_ROWS_SQL = f"""
    SELECT {sql.FIELD_LIST}, ingest_dt, source, reason
    FROM {_RAW_WITH_REJECTION_REASON} WHERE reason IS NOT NULL"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule, per landing day and source."""
    return cleaning.compute_cleaning_funnel(read(spark, data_dir, "raw_transactions"))


CLEANING_FUNNEL_SQL = f"""
    SELECT ingest_dt, source, count(*) AS raw_rows,
        count(*) FILTER (reason = 'null_field') AS null_field,
        count(*) FILTER (reason = 'bad_time') AS bad_time,
        count(*) FILTER (reason = 'bad_amount') AS bad_amount,
        count(*) FILTER (reason = 'bad_item_count') AS bad_item_count,
        count(*) FILTER (reason = 'duplicate') AS duplicate,
        count(*) FILTER (reason IS NULL) AS clean_rows, clean_rows / raw_rows AS clean_share
    FROM {_RAW_WITH_REJECTION_REASON} GROUP BY ingest_dt, source"""


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every standard contract rule against each landing day's clean rows.

    Use `Contract.enforce` to raise on violations instead of reporting them.
    """
    raw_df = read(spark, data_dir, "raw_transactions")
    report_df = STANDARD_CONTRACT.report(
        cleaning.clean(raw_df), ["ingest_dt"], groups=raw_df
    )
    return report_df.withColumnRenamed("all_passed", "day_passed")


CONTRACT_REPORT_SQL = f"""
    WITH counts AS (
        SELECT ingest_dt, [count(*), count(*) - count(amount), count(*) - count(customer_id),
            count(*) FILTER {sql.BAD_CURRENCY}, count(*) FILTER {sql.BAD_AMOUNT}] AS found
        FROM {sql.CLEAN_RAW} GROUP BY ingest_dt),
    results AS (
        SELECT ingest_dt, rule_no, rule_name, coalesce(found[rule_no], 0) AS observed,
            (observed > 0) = (rule_no = 1) AS passed
        FROM (
            SELECT DISTINCT ingest_dt, unnest([1, 2, 3, 4, 5]) AS rule_no,
                unnest(['row_count', 'amount_not_null', 'customer_id_not_null', 'currency_in_set',
                    'amount_between']) AS rule_name
            FROM raw_transactions)
        LEFT JOIN counts USING (ingest_dt))
    SELECT *, bool_and(passed) OVER (PARTITION BY ingest_dt) AS day_passed FROM results"""


def contract_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-defined contracts against each landing day's raw rows.

    The rules are configuration and don't grow with the data. They compile into a single aggregation.
    """
    rules = read(spark, data_dir, "contract_rules").collect()
    return evaluate_declared_contracts(
        read(spark, data_dir, "raw_transactions"), rules, ["ingest_dt"]
    )


_UNPIVOTED_FIELDS = " UNION ALL ".join(
    f"""SELECT ingest_dt, '{name}' AS field_name, {name not in sql.NUMERIC_FIELD_NAMES} AS is_text,
        {"NULL" if name in sql.NUMERIC_FIELD_NAMES else name}::VARCHAR AS text,
        {name if name in sql.NUMERIC_FIELD_NAMES else "NULL"}::DOUBLE AS number FROM raw_transactions"""
    for name in sql.FIELD_NAMES
)
DECLARED_RULES_SQL = f"""
    WITH days AS (SELECT ingest_dt, count(*) AS size FROM raw_transactions GROUP BY ingest_dt),
    offenders AS (
        SELECT ingest_dt, rule_id, count(*) FILTER (CASE kind
            WHEN 'not_null' THEN text IS NULL AND number IS NULL
            WHEN 'in_set' THEN NOT list_contains(allowed, text)
            ELSE isnan(number) OR number < min_value OR number > max_value END) AS found
        FROM ({_UNPIVOTED_FIELDS}) JOIN contract_rules USING (field_name)
        WHERE kind = 'not_null' OR (kind = 'between' AND NOT is_text)
            OR (kind = 'in_set' AND is_text AND allowed IS NOT NULL)
        GROUP BY ingest_dt, rule_id),
    results AS (
        SELECT ingest_dt, rule_id, contract_name, if(kind = 'row_count', size, found) AS observed,
            if(kind = 'row_count',
                size BETWEEN coalesce(min_value, size) AND coalesce(max_value, size),
                coalesce(found = 0, false)) AS passed
        FROM (SELECT * FROM days, contract_rules) LEFT JOIN offenders USING (ingest_dt, rule_id))
    SELECT *, bool_and(passed) OVER (PARTITION BY ingest_dt, contract_name) AS contract_passed
    FROM results"""


def contract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each landing day, quarantining contract violations, and return the quarantined rows."""
    raw_df = read(spark, data_dir, "raw_transactions")
    lake = create_lake(spark)
    store_days_with_quarantine(lake, raw_df, collect_distinct_days(raw_df, "ingest_dt"))
    return lake.quarantine.read().select(
        *FIELDS, "ingest_dt", "dt", "bad_currency", "bad_amount"
    )


VIOLATING_ROWS_SQL = f"""
    SELECT {sql.FIELD_LIST}, ingest_dt, dt,
        {sql.BAD_CURRENCY} AS bad_currency, {sql.BAD_AMOUNT} AS bad_amount
    FROM {sql.CLEAN_RAW} WHERE bad_currency OR bad_amount"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct counts and min/max per field and landing day to help define contracts."""
    return raw_quality.profile_columns(read(spark, data_dir, "raw_transactions"))


COLUMN_PROFILE_SQL = f"""
    SELECT ingest_dt, field_name, count(*) AS row_count,
        count(*) - count(text) - count(number) AS null_count,
        count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
        if(is_text, count(*) FILTER (text = ''), NULL) AS empty_count,
        max(length(text))::INTEGER AS max_length,
        min(number) FILTER (isfinite(number)) AS min_value,
        max(number) FILTER (isfinite(number)) AS max_value
    FROM ({_UNPIVOTED_FIELDS}) GROUP BY ingest_dt, field_name, is_text"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs with their landing day counts and conflicting fields."""
    return raw_quality.find_duplicate_ids(read(spark, data_dir, "raw_transactions"))


_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in sql.FIELD_NAMES
)
DUPLICATE_IDS_SQL = f"""
    SELECT transaction_id, count(*) AS copies, count(DISTINCT ({sql.FIELD_LIST})) AS versions,
        count(DISTINCT ingest_dt) AS landing_days, min(ingest_dt) AS first_ingest_dt,
        max(ingest_dt) AS last_ingest_dt, concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields
    FROM {sql.VALID_RAW} GROUP BY transaction_id HAVING copies > 1"""


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources delivered each day's transactions and count their amount mismatches."""
    return raw_quality.reconcile_sources(read(spark, data_dir, "raw_transactions"))


SOURCE_RECONCILIATION_SQL = f"""
    WITH usable AS {sql.VALID_RAW},
    claims AS (SELECT DISTINCT ingest_dt, transaction_id, source, amount FROM usable),
    disputes AS (
        SELECT DISTINCT ingest_dt, transaction_id, true AS disputed
        FROM claims a JOIN claims b USING (ingest_dt, transaction_id)
        WHERE a.source <> b.source AND a.amount <> b.amount),
    transactions AS (
        SELECT ingest_dt, transaction_id, count(*) AS copies,
            string_agg(DISTINCT source, ',' ORDER BY source) AS sources
        FROM usable GROUP BY ingest_dt, transaction_id)
    SELECT ingest_dt, sources, count(*) AS txn_count, sum(copies)::BIGINT AS raw_rows,
        count(disputed) AS amount_mismatches
    FROM transactions LEFT JOIN disputes USING (ingest_dt, transaction_id)
    GROUP BY ingest_dt, sources"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days from event to landing, which determines the required lookback window."""
    return raw_quality.compute_arrival_lag(read(spark, data_dir, "raw_transactions"))


ARRIVAL_LAG_SQL = f"""
    SELECT ingest_dt, source, (ingest_dt::DATE - dt::DATE)::INTEGER AS lag_days,
        count(*) AS row_count, count(*) FILTER (event_time[:10] <> dt) AS shifted_rows,
        sum(count(*)) OVER (PARTITION BY ingest_dt, source ORDER BY lag_days)
            / sum(count(*)) OVER (PARTITION BY ingest_dt, source) AS cumulative_share
    FROM {sql.with_event_time_columns("raw_transactions")} WHERE event_ts IS NOT NULL
    GROUP BY ingest_dt, source, lag_days"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's JSON keys and types per day to detect producer schema drift."""
    return topic_quality.compute_schema_drift(read(spark, data_dir, "topic_messages"))


SCHEMA_DRIFT_SQL = f"""
    WITH objects AS (
        SELECT doc, {sql.to_utc("broker_ts")} AS arrived, arrived::DATE::VARCHAR AS arrival_dt,
            count(*) OVER (PARTITION BY arrival_dt) AS day_size
        FROM {sql.MESSAGE_DOCS} WHERE json_type(doc) = 'OBJECT'),
    members AS (
        SELECT *, unnest(list_distinct(json_keys(doc) || {sql.FIELD_NAMES})) AS key_name
        FROM objects),
    typed AS (SELECT *, json_type(doc, '$."' || key_name || '"') AS kind FROM members)
    SELECT arrival_dt, key_name,
        CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS message_count, count(*) / min(day_size) AS share,
        list_contains({sql.FIELD_NAMES}, key_name) AS in_schema, min(arrived) AS first_seen
    FROM typed GROUP BY 1, 2, 3"""


def missed_stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing days that need a rerun because messages arrived after the day closed."""
    return topic_quality.find_days_with_late_messages(
        read(spark, data_dir, "topic_messages")
    )


LATE_MESSAGES_SQL = f"""
    SELECT ingest_dt, count(*) AS landed_rows, count(*) FILTER (delay >= 0) AS missed_rows,
        count(DISTINCT transaction_id)
            - count(DISTINCT transaction_id) FILTER (delay < 0) AS new_ids,
        max(delay) // 1000000 AS max_delay_seconds
    FROM (SELECT *, epoch_us(broker_ts) - epoch_us(ingest_dt::DATE + 1) AS delay
        FROM {sql.LANDED_MESSAGES})
    GROUP BY ingest_dt HAVING missed_rows > 0"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and list all of its validation errors."""
    validated_df = requests.validate(read(spark, data_dir, "score_requests"))
    return validated_df.select("request_id", "valid", "errors")


REQUEST_ERRORS_SQL = """
    SELECT request_id, errors = '' AS valid, errors FROM (
        SELECT request_id, concat_ws(',',
            CASE WHEN amount IS NULL THEN 'amount_missing'
                WHEN amount < 0 OR NOT isfinite(amount) THEN 'amount_range' END,
            CASE WHEN item_count IS NULL THEN 'item_count_missing'
                WHEN item_count < 1 THEN 'item_count_range' END,
            CASE WHEN payment_method IS NULL THEN 'payment_method_missing' END,
            CASE WHEN country IS NULL THEN 'country_missing' END) AS errors
        FROM score_requests)"""


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each day's requests and the training data."""
    baseline_df = read(spark, data_dir, "processed_history")
    return requests.compute_feature_drift(
        read(spark, data_dir, "score_requests"), baseline_df
    )


_BINS = """unnest(['amount', 'item_count', 'payment_method', 'country']) AS feature,
    unnest([least(floor(amount / 50), 20)::INTEGER::VARCHAR, item_count::VARCHAR,
        payment_method, country]) AS bin"""
REQUEST_DRIFT_SQL = f"""
    WITH usual AS (
        SELECT feature, bin, count(*) / (SELECT count(*) FROM processed_history) AS usual_share
        FROM (SELECT {_BINS} FROM processed_history) GROUP BY feature, bin),
    daily AS (
        SELECT request_dt, feature, bin, count(*) AS size,
            size / sum(size) OVER (PARTITION BY request_dt, feature) AS share
        FROM (SELECT {sql.to_utc("received_at")}::DATE::VARCHAR AS request_dt, {_BINS}
            FROM score_requests JOIN ({REQUEST_ERRORS_SQL}) USING (request_id) WHERE valid)
        GROUP BY request_dt, feature, bin)
    SELECT request_dt, feature, sum(size)::BIGINT AS request_count,
        sum(if(usual_share IS NULL, size, 0))::BIGINT AS unseen_count,
        sum(abs(coalesce(share, 0) - coalesce(usual_share, 0))) / 2 AS distance
    FROM daily FULL JOIN (SELECT * FROM (SELECT DISTINCT request_dt FROM daily), usual)
        USING (request_dt, feature, bin)
    GROUP BY request_dt, feature"""
