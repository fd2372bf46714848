"""Tests for cleaning, deduplication and data contracts."""

import math
import random

import pytest

from tests import odd_tables
from tests.helpers import (
    DAY1,
    DAY2,
    assert_same_rows,
    collect_dicts,
    make_df,
    select_columns,
    raw,
)
from txnlake.errors import ContractViolationError
from txnlake.operators.cleaning import clean, get_rejected_rows, deduplicate_valid_rows
from txnlake.operators.contracts import STANDARD_CONTRACT, Contract
from txnlake.operators.dedup import drop_first
from txnlake.schema import FIELDS

RAW_COLUMNS = (*FIELDS, "ingest_dt", "source")


def test_invalid_duplicate_never_replaces_valid_row(spark):
    rows = [
        raw(event_time=f"{DAY1}T01:00:00", amount=-1.0),
        raw(amount=7.0),
        raw(amount=8.0),
    ]
    assert [row.amount for row in clean(make_df(spark, rows)).collect()] == [7.0]


def test_deduplicates_per_ingest_date_unless_keys_are_overridden(spark):
    df = make_df(spark, [raw(), raw(), raw(ingest_dt=DAY2)])
    assert clean(df).count() == 2
    assert clean(df, keys=["transaction_id"]).count() == 1


def test_cleaning_is_order_independent_and_idempotent(spark):
    rows = odd_tables.raw_transactions()
    expected = select_columns(
        collect_dicts(deduplicate_valid_rows(make_df(spark, rows))), *RAW_COLUMNS
    )
    random.Random(1).shuffle(rows)
    second_pass_df = deduplicate_valid_rows(
        deduplicate_valid_rows(make_df(spark, rows).repartition(5)).select(*RAW_COLUMNS)
    )
    assert_same_rows(second_pass_df.select(*RAW_COLUMNS), expected)


def test_union_of_valid_and_rejected_rows_equals_input(spark):
    rows = odd_tables.raw_transactions()
    repartitioned_df = make_df(spark, rows).repartition(7)
    combined_rows = collect_dicts(
        deduplicate_valid_rows(repartitioned_df)
    ) + collect_dicts(get_rejected_rows(repartitioned_df))
    assert_same_rows(select_columns(combined_rows, *RAW_COLUMNS), rows)


def test_drops_only_first_row_of_hot_key_across_partitions(spark):
    df = spark.range(0, 3000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    duplicates_df = drop_first(df, ["key"], [df.id.desc()])
    assert sorted(row.id for row in duplicates_df.collect()) == list(range(0, 2997, 3))


def test_bounds_are_inclusive_nulls_pass_and_nan_fails(spark):
    amounts = [0.0, 0.01, 999999.0, 999999.01, None, math.nan]
    df = make_df(spark, [raw(str(i), amount=x) for i, x in enumerate(amounts)])
    report_df = (
        Contract().expect_between("amount", 0.01, 999999).report(df, ["transaction_id"])
    )
    passed = [row.passed for row in report_df.orderBy("transaction_id").collect()]
    assert passed == [False, True, True, False, True, False]


def test_enforce_reports_all_failed_rules_in_order_with_counts(spark):
    rows = [
        raw(currency="usd", customer_id=None),
        raw(currency="XYZ"),
        raw(currency=None),
    ]
    contract = (
        Contract()
        .expect_in_set("currency", ["USD"])
        .expect_not_null("amount")
        .expect_row_count(high=2)
        .expect_not_null("customer_id")
    )
    with pytest.raises(ContractViolationError) as exc_info:
        contract.enforce(make_df(spark, rows))
    assert str(exc_info.value) == (
        "failed rules: currency_in_set (2 rows); row_count (3 rows); customer_id_not_null (1 rows)"
    )


def test_standard_contract_requires_at_least_one_row(spark):
    STANDARD_CONTRACT.enforce(make_df(spark, [raw()]))
    Contract().enforce(make_df(spark, []))
    with pytest.raises(ValueError, match=r"row_count \(0 rows\)"):
        STANDARD_CONTRACT.enforce(make_df(spark, []))
