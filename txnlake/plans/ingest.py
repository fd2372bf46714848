"""Ingest REST responses and file drops into the raw zone. Each delivery is all-or-nothing.

Every job returns a rejection report: one row per rejected delivery, with `ingest_dt` and `reason`.
Reports are also written to `<raw zone>/rejected_deliveries/source=<feed>/`.

With `whole_days`, one rejected delivery blocks all deliveries with the same ingest date.
"""

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txnlake.functions.timestamps import calendar_day
from txnlake.operators.records import (
    parse_csv_records,
    parse_jsonl_records,
    parse_response_records,
)
from txnlake.schema import FIELDS
from txnlake.session import run_concurrently, collect_distinct_days, persisted
from txnlake.sources import rest
from txnlake.sources.raw_zone import RawZone
from txnlake.sources.tables import Table, materialized

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTS = 5


@dataclass(frozen=True)
class Feeds:
    """Batch inputs: URLs to fetch, recorded responses and delivered files."""

    urls: DataFrame | None = None
    responses: DataFrame | None = None
    files: DataFrame | None = None


def ingest_feeds(
    feeds: Feeds, zone: RawZone, day: str | None = None
) -> list[DataFrame]:
    """Ingest the provided feeds concurrently and return their rejection reports."""
    jobs = [
        partial(job, feed, zone, day)
        for job, feed in (
            (ingest_urls, feeds.urls),
            (ingest_responses, feeds.responses),
            (ingest_files, feeds.files),
        )
        if feed is not None
    ]
    return run_concurrently(zone.spark, *jobs)


def ingest_responses(
    responses: DataFrame,
    zone: RawZone,
    day: str | None = None,
    whole_days: bool = False,
) -> DataFrame:
    """Ingest recorded REST responses into `source=api`, optionally for a single ingest date.

    A response is rejected if it has an HTTP error, a body without an array, or any invalid record.
    """
    records_df = parse_response_records(_filter_by_landing_day(responses, day))
    return _land_valid_deliveries(records_df, "fetch_id", zone, "api", whole_days)


def ingest_urls(
    urls: DataFrame, zone: RawZone, day: str | None = None, **options
) -> DataFrame:
    """Fetch `urls` (`fetch_id`, `url`, `ingest_dt`) on the executors and ingest the responses.

    Responses are materialized first. Otherwise, losing an executor could trigger a refetch and
    ingest a different body from the one that was validated. `options` are passed to `rest.fetch`.
    """
    with materialized(
        rest.fetch(_filter_by_landing_day(urls, day), **options)
    ) as responses:
        return ingest_responses(responses, zone)


def ingest_files(
    files: DataFrame, zone: RawZone, day: str | None = None, whole_days: bool = False
) -> DataFrame:
    """Ingest CSV and JSON Lines file drops into `source=files`, optionally for a single ingest date.

    Any invalid line or record rejects the entire drop. Drops with no records are also reported.
    """
    files = _filter_by_landing_day(files, day)
    columns = ["drop_id", "ingest_dt", *FIELDS, "error"]
    csv_df = parse_csv_records(files.filter("file_format = 'csv'")).select(columns)
    jsonl_df = parse_jsonl_records(files.filter("file_format = 'jsonl'")).select(
        columns
    )
    return _land_valid_deliveries(
        csv_df.union(jsonl_df), "drop_id", zone, "files", whole_days, files
    )


def read_rejection_reports(zone: RawZone, source: str) -> DataFrame | None:
    """Read all stored rejection reports for a feed, or return None if it was never ingested."""
    reports_dir = f"rejected_deliveries/source={source}"
    if not zone.folder.has_file((".parquet",), reports_dir):
        return None
    return zone.spark.read.parquet(f"{zone.root}/{reports_dir}").drop("run")


def route_records_by_status(records_df: DataFrame, path: str) -> DataFrame:
    """Accept or quarantine each strictly parsed record, instead of rejecting entire deliveries.

    Valid records go to `<path>/status=accepted`. Invalid records go to `<path>/status=quarantined`,
    with their raw text and `error`. Both are written in a single pass and returned together.
    """
    is_invalid = col("error").isNotNull()
    classified_df = records_df.withColumns(
        {
            "line_text": when(is_invalid, col("line_text")),
            "status": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    classified_df.write.partitionBy("status").parquet(path, mode="append")
    return Table(
        records_df.sparkSession, path, classified_df.schema.toDDL(), ("status",)
    ).read()


def _filter_by_landing_day(deliveries_df: DataFrame, day: str | None) -> DataFrame:
    return (
        deliveries_df.filter(col("ingest_dt") == calendar_day(day))
        if day
        else deliveries_df
    )


def _land_valid_deliveries(
    records_df: DataFrame,
    delivery_id_col: str,
    zone: RawZone,
    source: str,
    whole_days: bool,
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Write error-free deliveries to the raw zone and return the rejection report.

    Deliveries in `expected_df` are also rejected if they have no records.
    """
    keys = [delivery_id_col, "ingest_dt"]
    report_path = (
        f"{zone.root}/rejected_deliveries/source={source}/run={uuid.uuid4().hex}"
    )
    with persisted(records_df):
        errors_df = records_df.filter("error IS NOT NULL").select(*keys, "error")
        if expected_df is not None:
            nonempty_deliveries_df = records_df.select(*keys).distinct()
            empty_deliveries_df = (
                expected_df.select(*keys)
                .distinct()
                .join(nonempty_deliveries_df, keys, "left_anti")
            )
            errors_df = errors_df.union(
                empty_deliveries_df.withColumn("error", lit("no_records"))
            )
        rejections_df = errors_df.groupBy(*keys).agg(F.min("error").alias("reason"))
        rejections_df.write.parquet(report_path)
        # Read the report back so Spark knows its size and broadcasts it only if it is small.
        report_df = zone.spark.read.schema(rejections_df.schema).parquet(report_path)
        if whole_days:
            accepted_df = records_df.filter(
                ~col("ingest_dt").isin(collect_distinct_days(report_df, "ingest_dt"))
            )
        else:
            accepted_df = records_df.join(report_df, keys, "left_anti")
        zone.land(accepted_df.withColumn("source", lit(source)))
    if examples := report_df.take(_MAX_LOGGED_REJECTS):
        summary = ", ".join(
            f"{row[delivery_id_col]} ({row.reason})" for row in examples
        )
        log.warning(
            "rejected %s deliveries are listed in %s; among them: %s",
            source,
            report_path,
            summary,
        )
    return report_df
