"""Tests for properties of executed query plans that affect performance at scale."""

import re

import pytest

from tests.helpers import DAY1, DAY2, make_df, processed
from txnlake import schema
from txnlake.operators.cleaning import get_rejected_rows
from txnlake.operators.dedup import mark_repeats, skip_unique
from txnlake.operators.velocity import with_velocity
from txnlake.queries import inputs, models, quality
from txnlake.session import settings


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_get_rejected_rows_uses_one_full_scan_and_one_key_scan(
    spark, sample_dir, capsys
):
    plan = get_final_plan(
        get_rejected_rows(inputs.read(spark, sample_dir, "raw_transactions")), capsys
    )
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<transaction_id:string,ingest_dt:string>" in plan
    assert plan.count("RLIKE") == 1


def test_cleaning_funnel_parses_timestamps_once_and_shuffles_only_partial_aggregates(
    spark, sample_dir, capsys
):
    plan = get_final_plan(quality.cleaning_funnel(spark, sample_dir), capsys)
    assert plan.count("RLIKE") == 1
    assert plan.count("Exchange") == 2
    assert len(re.findall(r"Exchange .*\n.*Aggregate.*partial_", plan)) == 2


def test_read_day_prunes_partitions_and_columns(spark, lake, capsys):
    lake.processed.write(
        make_df(spark, [processed(), processed(event_time=DAY2)], schema.PROCESSED)
    )
    _, day_df = lake.read_day(DAY1)
    assert len(day_df.inputFiles()) == 1
    assert "ReadSchema: struct<amount:double>" in get_final_plan(
        day_df.select("amount"), capsys
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: skip_unique(df, ["customer_id"]),
        lambda df: mark_repeats(df, ["customer_id"]),
        lambda df: with_velocity(df, ["guest"]),
    ],
    ids=["skip_unique", "mark_repeats", "with_velocity"],
)
def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(spark, capsys, operator):
    skewed_df = spark.range(0, 240_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS transaction_id",
        "if(id % 3 = 0, 'guest', string(id)) AS customer_id",
        "timestamp_seconds(if(id % 30 = 0, id, 0)) AS event_ts",
        "1D AS amount",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(operator(skewed_df), capsys)
