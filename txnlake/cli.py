"""Run one job on a transaction lake. Cluster settings come from spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from txnlake.errors import DataError
from txnlake.functions.timestamps import calendar_day, get_current_utc_date
from txnlake.lake import Lake, LiveTables
from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec
from txnlake.plans import (
    daily,
    ingest,
    maintenance,
    models,
    process,
    quarantine,
    strict,
    upsert,
)
from txnlake.schema import REQUESTS, TRANSACTION
from txnlake.sources.drops import read_drops
from txnlake.sources.raw_zone import RawZone
from txnlake.sources.rest import create_url_df
from txnlake.sources.topic import FolderTopic, KafkaTopic, Topic
from txnlake.streaming import live_metrics, monitors
from txnlake.streaming.buffering import BufferedConsumer
from txnlake.streaming.landing import land_stream, publish_transactions
from txnlake.streaming.processing import process_stream
from txnlake.streaming.runs import StreamRun
from txnlake.streaming.winners import clean_stream

log = logging.getLogger(__name__)

# Options shared by multiple commands, mapping each flag to its `add_argument` kwargs.
_INGEST_DATE_ARGS = {
    "--day": {"type": calendar_day, "help": "the landing day; default: today in UTC"}
}
_EVENT_DATE_ARGS = {
    "--day": {
        "type": calendar_day,
        "help": "default: the progress marker's, else today",
    }
}
_MIRROR_ARGS = {
    "--mirror": {"help": "the root of a second store to copy the outputs to"}
}
_FEED_ARGS = {
    "--url": {"action": "append", "help": "a REST source to fetch; may be repeated"},
    "--files": {"help": "a folder of delivered *.csv and *.jsonl files"},
}
_TOPIC_ARGS = {
    "--topic": {
        "required": True,
        "help": "a Kafka topic, or without --brokers a folder",
    },
    "--brokers": {"help": "Kafka's bootstrap servers"},
    "--group": {"help": "the consumer group; default: a fresh one"},
    "--client-option": {
        "action": "append",
        "help": "NAME=VALUE for Kafka; may be repeated",
    },
}
_STREAM_ARGS = {
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for this job's progress",
    },
    "--max-seconds": {
        "type": float,
        "default": StreamRun.interval_seconds,
        "help": "per flush",
    },
    "--drain": {
        "action": "store_true",
        "help": "end once caught up, instead of running on",
    },
}
_FEATURE_ARGS = {
    "--numeric": {"nargs": "*", "default": DEFAULT_FEATURES.numeric},
    "--categorical": {"nargs": "*", "default": DEFAULT_FEATURES.categorical},
    "--threshold": {"type": float, "default": DEFAULT_FEATURES.threshold},
    "--label": {"default": DEFAULT_FEATURES.label},
}


def _ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Ingest REST sources and files into the raw zone. Fails if any delivery is rejected."""
    day = args.day or get_current_utc_date()
    reports = ingest.ingest_feeds(_build_feeds(lake, args, day), lake.raw, day)
    if rejected_count := sum(report.count() for report in reports):
        raise DataError(
            f"{rejected_count} deliveries were rejected; the others have landed"
        )


def _process(lake: Lake, args: argparse.Namespace) -> None:
    """Clean, validate and publish the data for one ingest date."""
    process.process_day(
        lake, args.day or get_current_utc_date(), mirror=_get_mirror_lake(lake, args)
    )


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Backfill a range of ingest dates. Fails if any date fails validation."""
    _raise_on_failed_days(
        process.backfill(lake, args.first, args.last, _get_mirror_lake(lake, args))
    )


def _process_late_data(lake: Lake, args: argparse.Namespace) -> None:
    """Reprocess ingest dates with late-arriving raw data. Fails if any date fails validation."""
    _raise_on_failed_days(
        process.reprocess_stale_days(lake, _get_mirror_lake(lake, args))
    )


def _resume(lake: Lake, args: argparse.Namespace) -> None:
    """Finalize the dates that an interrupted run left without metrics."""
    process.finalize_pending_days(lake, _get_mirror_lake(lake, args))


def _quarantine_and_publish(lake: Lake, args: argparse.Namespace) -> None:
    """Quarantine the invalid rows of a date that failed validation and publish the rest."""
    days = [args.day or get_current_utc_date()]
    quarantine.store_days_with_quarantine(lake, lake.raw.read(days), days)
    process.finalize_pending_days(lake, _get_mirror_lake(lake, args))


def _deduplicate_processed(lake: Lake, _args: argparse.Namespace) -> None:
    """Remove duplicates left in the processed table by append-mode reruns."""
    maintenance.deduplicate_reruns(lake)


def _upsert(lake: Lake, args: argparse.Namespace) -> None:
    """Upsert the data for one ingest date into the current transactions table."""
    day = args.day or get_current_utc_date()
    if failures := upsert.upsert_days(lake.current, lake.raw.read([day]), [day]).failed:
        raise failures[day]


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact the small raw files for one ingest date into larger files in another raw zone."""
    day = args.day or get_current_utc_date()
    target = RawZone(lake.spark, args.target)
    if target.has_day(day):
        raise DataError(f"{target.path} already has files for {day}")
    maintenance.compact(lake.raw.lines([day]), target, args.file_bytes)


def _train(lake: Lake, args: argparse.Namespace) -> None:
    """Train the high-value classifier on one event date and save the model."""
    models.train_day(
        lake, args.day, _build_feature_spec(args), _get_mirror_lake(lake, args)
    )


def _predict(lake: Lake, args: argparse.Namespace) -> None:
    """Overwrite the predictions for one event date using the current model."""
    models.predict_day(lake, args.day, _get_mirror_lake(lake, args))


def _score(lake: Lake, args: argparse.Namespace) -> None:
    """Score a Parquet table of requests with the current model."""
    requests_df = lake.spark.read.schema(REQUESTS).parquet(args.requests)
    models.score_requests(lake, requests_df).write.parquet(args.answers)


def _run_daily(lake: Lake, args: argparse.Namespace) -> None:
    """Ingest, process, train and predict for one day."""
    day = args.day or get_current_utc_date()
    feeds = _build_feeds(lake, args, day)
    daily.run_day(
        lake,
        day,
        feeds,
        _build_feature_spec(args),
        _get_mirror_lake(lake, args),
        args.start_at,
    )


def _run_strict(lake: Lake, args: argparse.Namespace) -> None:
    """Run or resume one day, publishing nothing if a feed is empty or a delivery is rejected."""
    day = args.day or get_current_utc_date()
    strict.run_day(
        lake,
        day,
        _build_feeds(lake, args, day),
        _build_feature_spec(args),
        _get_mirror_lake(lake, args),
    )


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    """Publish a Parquet table of transactions to the topic."""
    publish_transactions(
        lake.spark.read.schema(TRANSACTION).parquet(args.table), _build_topic(args)
    )


def _consume(lake: Lake, args: argparse.Namespace) -> None:
    """Consume messages from the topic into the raw zone."""
    if args.max_records is None:
        land_stream(_build_topic(args), lake.raw, _run(args)).awaitTermination()
        return
    with BufferedConsumer(
        _build_topic(args), lake.raw, _run(args), args.max_records
    ) as consumer:
        consumer.query.awaitTermination()


def _stream_raw_files(lake: Lake, args: argparse.Namespace) -> None:
    """Process raw files as they arrive. Use resume to publish metrics for the affected dates."""
    process_stream(lake, _run(args)).awaitTermination()


def _stream_live_table(lake: Lake, args: argparse.Namespace) -> None:
    """Stream updates from the topic into one of the live tables."""
    jobs = {
        "transactions": clean_stream,
        "metrics": live_metrics.metrics_stream,
        "serving_view": lambda messages_df, view, run: live_metrics.start_serving_stream(
            messages_df, lake.processed.stream(), view, run
        ),
        "health": monitors.health_stream,
        "volume": monitors.volume_stream,
    }
    messages_df = _build_topic(args).stream(lake.spark)
    table = getattr(lake.live, args.table)
    jobs[args.table](messages_df, table, _run(args)).awaitTermination()


_COMMANDS = {
    "ingest": (_ingest, _INGEST_DATE_ARGS | _FEED_ARGS),
    "process": (_process, _INGEST_DATE_ARGS | _MIRROR_ARGS),
    "backfill": (
        _backfill,
        {"--first": {"type": calendar_day}, "--last": {"type": calendar_day}}
        | _MIRROR_ARGS,
    ),
    "catch-up": (_process_late_data, _MIRROR_ARGS),
    "resume": (_resume, _MIRROR_ARGS),
    "rescue": (_quarantine_and_publish, _INGEST_DATE_ARGS | _MIRROR_ARGS),
    "repair": (_deduplicate_processed, {}),
    "upsert": (_upsert, _INGEST_DATE_ARGS),
    "compact": (
        _compact,
        _INGEST_DATE_ARGS
        | {
            "--target": {"required": True, "help": "the root of the raw zone to write"},
            "--file-bytes": {"type": int, "default": maintenance.TARGET_FILE_BYTES},
        },
    ),
    "train": (_train, _EVENT_DATE_ARGS | _FEATURE_ARGS | _MIRROR_ARGS),
    "predict": (_predict, _EVENT_DATE_ARGS | _MIRROR_ARGS),
    "score": (
        _score,
        {"--requests": {"required": True}, "--answers": {"required": True}},
    ),
    "daily": (
        _run_daily,
        _INGEST_DATE_ARGS
        | _FEED_ARGS
        | _FEATURE_ARGS
        | _MIRROR_ARGS
        | {"--start-at": {"choices": daily.STAGES, "default": daily.STAGES[0]}},
    ),
    "strict": (
        _run_strict,
        _INGEST_DATE_ARGS | _FEED_ARGS | _FEATURE_ARGS | _MIRROR_ARGS,
    ),
    "publish": (_publish, {"--table": {"required": True}} | _TOPIC_ARGS),
    "consume": (
        _consume,
        _TOPIC_ARGS
        | _STREAM_ARGS
        | {"--max-records": {"type": int, "help": "flush at so many records too"}},
    ),
    "follow": (_stream_raw_files, _STREAM_ARGS),
    "live": (
        _stream_live_table,
        {
            "--table": {
                "required": True,
                "choices": [table.name for table in fields(LiveTables)],
            }
        }
        | _TOPIC_ARGS
        | _STREAM_ARGS,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `DataError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"txnlake {args.command}").getOrCreate()
    try:
        args.job(Lake.at(spark, args.lake).with_format(args.format), args)
    except DataError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("lake", help="the lake's root, as a Hadoop URI")
        subparser.add_argument(
            "--format", help="of the processed table: parquet (default) or delta"
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(job=job)
    return parser


def _raise_on_failed_days(results: process.DailyValidationResults) -> None:
    if results.failed:
        raise DataError(f"these days were held back: {', '.join(results.failed)}")


def _build_feeds(lake: Lake, args: argparse.Namespace, day: str) -> ingest.Feeds:
    return ingest.Feeds(
        urls=create_url_df(lake.spark, args.url, day) if args.url else None,
        files=read_drops(lake.spark, args.files, day) if args.files else None,
    )


def _get_mirror_lake(lake: Lake, args: argparse.Namespace) -> Lake | None:
    return Lake.at(lake.spark, args.mirror) if args.mirror else None


def _build_feature_spec(args: argparse.Namespace) -> FeatureSpec:
    return FeatureSpec(
        tuple(args.numeric), tuple(args.categorical), args.threshold, args.label
    )


def _build_topic(args: argparse.Namespace) -> Topic:
    if not args.brokers:
        return FolderTopic(args.topic)
    options = dict(option.split("=", 1) for option in args.client_option or ())
    return KafkaTopic(
        args.brokers, args.topic, group_id=args.group, client_options=options
    )


def _run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.max_seconds, args.drain)
