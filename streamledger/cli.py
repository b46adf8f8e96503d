"""Command-line interface: run a query on a directory of tables or a streaming job on a log."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from streamledger import schemas
from streamledger.functions.times import BATCH_SECONDS, MINUTE_SECONDS, SlidingWindow
from streamledger.queries.catalog import QUERIES
from streamledger.session import build_session
from streamledger.sources.logs import FileSource, KafkaLog, Source
from streamledger.sources.offset_store import OffsetStore
from streamledger.sources.tables import BATCH_BYTES
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.final_counts import FinalCountPublishJob
from streamledger.streaming.minute_counts import (
    DeduplicatedMinuteCountJob,
    MinuteCountJob,
    MinuteCountPublishJob,
)
from streamledger.streaming.published import UpsertCountsJob
from streamledger.streaming.records import CleanLogJob, CommitOffsetsJob, UserLogicJob
from streamledger.streaming.sliding import DistinctIdsJob, SlidingCountJob
from streamledger.streaming.user_windows import UserWindowJob
from streamledger.streaming.wall_clock import WallClockCountJob
from streamledger.streaming.watermarked import WatermarkedMinuteCountJob

BATCH_RECORDS = 10**8

JOBS = {
    "sliding-counts": SlidingCountJob,
    "wall-clock-counts": WallClockCountJob,
    "distinct-ids": DistinctIdsJob,
    "minute-counts": MinuteCountJob,
    "deduplicated-counts": DeduplicatedMinuteCountJob,
    "watermarked-counts": WatermarkedMinuteCountJob,
    "publish-counts": MinuteCountPublishJob,
    "publish-final-counts": FinalCountPublishJob,
    "upsert-counts": UpsertCountsJob,
    "user-logic": UserLogicJob,
    "user-windows": UserWindowJob,
    "clean-log": CleanLogJob,
    "commit-offsets": CommitOffsetsJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamledger", description=__doc__)
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        type=_parse_setting,
        default=[],
        help="a Spark setting, which takes precedence over the library's own",
    )
    subparsers = parser.add_subparsers(required=True)
    _add_query_commands(
        subparsers.add_parser("run", help="run a query on a folder of tables")
    )
    _add_job_commands(subparsers.add_parser("follow", help="run a job on a live log"))
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("streamledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        "streamledger", dict(arguments.conf)
    )
    arguments.action(spark, arguments)


def _add_query_commands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand per query, with an option for each keyword-only parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        command = subparsers.add_parser(
            name, help=_get_doc_summary(query), description=inspect.getdoc(query)
        )
        command.set_defaults(action=_run_query, query=query)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        for option, default in _get_query_options(query).items():
            flag = "--" + option.replace("_", "-")
            if isinstance(default, bool):
                command.add_argument(flag, action="store_true")
            else:
                command.add_argument(
                    flag, default=default, type=_infer_arg_type(default)
                )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in _get_query_options(arguments.query)
    }
    result_df = arguments.query(spark, arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=80)


def _add_job_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_cls in JOBS.items():
        job_params = inspect.signature(job_cls).parameters
        command = subparsers.add_parser(
            name, help=_get_doc_summary(job_cls), description=inspect.getdoc(job_cls)
        )
        command.set_defaults(
            action=_run_streaming_job,
            job=job_cls,
            store=None,
            from_latest=False,
            logic=None,
            publish_to=None,
        )
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--log", help="a folder to which Parquet files of records are added"
        )
        source_group.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
        )
        command.add_argument(
            "--subscribe",
            metavar="TOPIC=PARTITIONS",
            nargs="+",
            type=_parse_subscription,
            default=[],
            help="the topics to read; needed with --kafka and with --store",
        )
        command.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        command.add_argument(
            "--checkpoint", help="the folder for Spark's record of its input"
        )
        command.add_argument("--batch-seconds", type=int, default=BATCH_SECONDS)
        command.add_argument(
            "--drain", action="store_true", help="stop at the end of the log"
        )
        command.add_argument(
            "--max-records",
            type=int,
            default=BATCH_RECORDS,
            help="from Kafka in one micro-batch",
        )
        command.add_argument(
            "--max-bytes",
            type=int,
            default=BATCH_BYTES,
            help="of files in one micro-batch",
        )
        if "strict" in job_params:
            command.add_argument(
                "--strict", action="store_true", help="stop at an unusable record"
            )
        if "raw" in job_params:
            command.add_argument(
                "--raw", action="store_true", help="pass on any payload, unparsed"
            )
        if "wait_seconds" in job_params:
            command.add_argument("--wait-seconds", type=int, default=MINUTE_SECONDS)
        if "window" in job_params:
            command.add_argument("--window-seconds", type=int, default=MINUTE_SECONDS)
            command.add_argument(
                "--slide-seconds", type=int, help="by default the batch interval"
            )
        if "consumer" in job_params:
            command.add_argument(
                "--store", help="the offset store to resume from and commit to"
            )
            command.add_argument("--group", default=name, help="the consumer group")
            command.add_argument(
                "--from-latest",
                action="store_true",
                help="on the first start, skip the backlog",
            )
        if "logic" in job_params:
            command.add_argument(
                "--logic",
                metavar="MODULE:FUNCTION",
                required=True,
                type=pkgutil.resolve_name,
            )
        if "send" in job_params:
            command.add_argument(
                "--publish-to", metavar="SERVERS", help="send counts to Kafka"
            )


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if bool(arguments.subscribe) != bool(arguments.kafka or arguments.store):
        raise SystemExit("--subscribe goes together with --kafka or --store")
    if arguments.from_latest and not arguments.store:
        raise SystemExit("--from-latest needs a --store to keep its start offsets in")
    arg_values = vars(arguments)
    options = {
        name: arg_values[name]
        for name in ("strict", "raw", "wait_seconds")
        if name in arg_values
    }
    if "window_seconds" in arg_values:
        slide_seconds = arguments.slide_seconds or arguments.batch_seconds
        options["window"] = SlidingWindow(arguments.window_seconds, slide_seconds)
    if arguments.store:
        options["consumer"] = _consumer(spark, arguments)
    if arguments.logic:
        options["logic"] = arguments.logic
    if arguments.publish_to:
        options["send"] = KafkaLog(arguments.publish_to).write
    job = arguments.job(spark, arguments.output, **options)

    source = _source(arguments)
    if arguments.drain:
        job.drain(source, arguments.checkpoint)
    else:
        job.wait_for(job.start(source, arguments.checkpoint, arguments.batch_seconds))


def _source(arguments: argparse.Namespace) -> Source:
    if arguments.log:
        return FileSource(arguments.log, max_bytes_per_batch=arguments.max_bytes)
    topics = [topic for topic, _ in arguments.subscribe]
    return KafkaLog(
        arguments.kafka, topics, {"maxOffsetsPerTrigger": str(arguments.max_records)}
    )


def _consumer(spark: SparkSession, arguments: argparse.Namespace) -> Consumer:
    rows = [
        (arguments.group, topic, count)
        for topic, count in dict(arguments.subscribe).items()
    ]
    return Consumer(
        OffsetStore(spark, arguments.store),
        spark.createDataFrame(rows, schemas.SUBSCRIPTIONS),
        arguments.group,
        from_latest=datetime.now(UTC) if arguments.from_latest else None,
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _get_query_options(query: Callable) -> dict[str, object]:
    return query.__kwdefaults__ or {}


def _infer_arg_type(default: object) -> Callable[[str], object]:
    if isinstance(default, datetime):
        return _parse_timestamp
    if callable(default):
        return pkgutil.resolve_name
    return str if default is None else type(default)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_subscription(text: str) -> tuple[str, int]:
    topic, partition_count = text.rsplit("=", 1)
    return topic, int(partition_count)
