"""Shared command-line option groups and helpers that build objects from parsed arguments."""

from __future__ import annotations

import json
from argparse import ArgumentParser as Parser
from argparse import Namespace as Arguments
from pathlib import Path

from clicksieve.config import DEFAULTS, Settings
from clicksieve.schemas import ENTRY_KEY, PUBLISHED_ENTRY
from clicksieve.sources.spool import SPOOL_PATTERN, Spool
from clicksieve.sources.topic import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from clicksieve.storage.external import FolderStore, Store, cassandra_store

_CASSANDRA_TABLE_KWARGS = {"nargs": 2, "metavar": ("KEYSPACE", "TABLE")}


def add_common_options(parser: Parser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new path"
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to show otherwise")


def add_settings_options(parser: Parser) -> None:
    parser.add_argument(
        "--settings", type=Path, help="JSON file of thresholds and durations"
    )
    add_key_value_option(parser, "--set", "one of those, like rules.max_events=20")


def add_topic_options(parser: Parser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--kafka", metavar="HOST:PORT", help="bootstrap servers")
    group.add_argument(
        "--topic-folder", help="Parquet folder that stands in for the topic"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--max-batch-bytes", type=int, help="most of a topic folder in one batch"
    )
    add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )


def add_live_options(parser: Parser) -> None:
    parser.add_argument(
        "--live", action="store_true", help="keep running, on the real clock"
    )
    parser.add_argument(
        "--trigger-seconds", type=int, help="time between live micro-batches"
    )


def add_spool_options(parser: Parser) -> None:
    parser.add_argument(
        "--spool", required=True, help="folder that logs are dropped into"
    )
    parser.add_argument(
        "--pattern", default=SPOOL_PATTERN, help="regex for whole names"
    )
    parser.add_argument(
        "--errors", help="folder that gets a copy of each log that fails"
    )
    parser.add_argument(
        "--max-line-bytes", type=int, help="a log with a longer line fails"
    )


def add_event_store_options(parser: Parser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--cassandra", **_CASSANDRA_TABLE_KWARGS, help="also upsert the events there"
    )
    group.add_argument("--event-table", help="or into this folder")


def add_store_options(parser: Parser) -> None:
    add_event_store_options(parser)
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--cassandra-blocklist",
        **_CASSANDRA_TABLE_KWARGS,
        help="also add the entries there",
    )
    group.add_argument("--blocklist-table", help="or to this folder")
    parser.add_argument(
        "--reset",
        action="store_true",
        help="empty all tables, those too, and replay the topic",
    )


def add_tables_option(parser: Parser) -> None:
    parser.add_argument("--tables", required=True, help="archive folder")


def add_logs_option(parser: Parser) -> None:
    parser.add_argument("--logs", required=True, help="folder of text logs")


def add_output_option(parser: Parser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder of the job's tables and state"
    )


def add_key_value_option(parser: Parser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def settings_from_args(args: Arguments, defaults: Settings = DEFAULTS) -> Settings:
    overrides = json.loads(args.settings.read_text()) if args.settings else {}
    for key_path, raw_value in args.set:
        group, _, name = key_path.rpartition(".")
        target = overrides.setdefault(group, {}) if group else overrides
        target[name] = json.loads(raw_value)
    return defaults.updated(overrides)


def topic_from_args(args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic_folder, args.topic, args.max_batch_bytes)


def spool_from_args(args: Arguments) -> Spool:
    return Spool(args.spool, args.pattern, args.errors, args.max_line_bytes)


def event_store_from_args(args: Arguments) -> Store | None:
    return _store(args.cassandra, args.event_table)


def blocklist_store_from_args(args: Arguments) -> Store | None:
    schema_and_key = PUBLISHED_ENTRY, ENTRY_KEY
    return _store(args.cassandra_blocklist, args.blocklist_table, *schema_and_key)


def trigger_from_args(args: Arguments, default_seconds: int) -> int | None:
    if not args.live:
        return None
    return default_seconds if args.trigger_seconds is None else args.trigger_seconds


def _store(
    cassandra_table: list[str] | None, folder: str | None, *schema_and_key: object
) -> Store | None:
    if cassandra_table:
        return cassandra_store(*cassandra_table, *schema_and_key)
    return FolderStore(folder, *schema_and_key) if folder else None
