"""Scoring streams with a saved model. Both queries are stateless and require no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from txnlake.ml.model import LogisticModel
from txnlake.ml.scoring import (
    PREDICTION_COLUMNS,
    PREDICTION_COLUMNS_SCHEMA,
    validate_and_score_requests,
    score,
)
from txnlake.operators.messages import decode_valid_messages
from txnlake.schema import REQUESTS
from txnlake.streaming.runs import StreamRun

SCORED_MESSAGES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, "
    f"transaction_id string, amount double, {PREDICTION_COLUMNS_SCHEMA}"
)


def score_request_stream(
    requests: DataFrame, model: LogisticModel, path: str, run: StreamRun
) -> StreamingQuery:
    """Score each request and write it exactly once to `<path>/status=answered`.

    Invalid requests go to `status=invalid`, with their `errors`, in the same commit.
    """
    status = when(col("valid"), "answered").otherwise("invalid")
    scored_df = (
        validate_and_score_requests(requests, model)
        .withColumn("status", status)
        .drop("valid")
    )
    return run.writer(scored_df).start(path, "parquet", partitionBy="status")


def read_scored_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests committed by `score_request_stream`, with predictions, `errors` and `status`."""
    schema = f"{REQUESTS}, errors string, {PREDICTION_COLUMNS_SCHEMA}, status string"
    return spark.read.schema(schema).parquet(path)


def score_message_stream(
    messages: DataFrame, model: LogisticModel, path: str, run: StreamRun
) -> StreamingQuery:
    """Score each valid topic message and write it exactly once, with `SCORED_MESSAGES_SCHEMA`."""
    scored_df = score(decode_valid_messages(messages), model).select(
        "msg_partition", "msg_offset", "transaction_id", "amount", *PREDICTION_COLUMNS
    )
    return run.writer(scored_df).start(path, "parquet")
