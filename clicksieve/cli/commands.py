"""CLI command handlers. Each returns the rows to display, and its docstring is its help text."""

from __future__ import annotations

import inspect
import json
import time
from argparse import Namespace as Arguments
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicksieve.cli.options import (
    blocklist_store_from_args,
    event_store_from_args,
    settings_from_args,
    spool_from_args,
    topic_from_args,
    trigger_from_args,
)
from clicksieve.config import DEFAULTS, MINUTE
from clicksieve.jobs.detection import DailyVerdicts, detect_in_logs
from clicksieve.jobs.loading import load_valid_files
from clicksieve.models import classifier
from clicksieve.plans import catalog
from clicksieve.sources import archive, spool, synthetic
from clicksieve.storage.workspace import new_folder
from clicksieve.streaming.blocklist import Enforcement
from clicksieve.streaming.clicks import ClickMatching
from clicksieve.streaming.clock_guard import GuardedWindowCounts
from clicksieve.streaming.deployment import run_deployment
from clicksieve.streaming.detector import Detector
from clicksieve.streaming.events import (
    ArrivalDelay,
    ClosedWindowAlerts,
    Deduplication,
    HeavyHitters,
)
from clicksieve.streaming.ingest import IngestHealth, LogWriter, SpoolIngest
from clicksieve.streaming.methods import METHODS
from clicksieve.streaming.scoring import WindowScoring
from clicksieve.streaming.sessions import Sessions
from clicksieve.streaming.shared_blocklist import SharedBlocklist, SharedBlocklistJob

# Default trigger interval for polling the spool folder and for generating logs.
SPOOL_TRIGGER_SECONDS = 2

DETECTOR_VIEWS: dict[str, Callable[[Detector], DataFrame]] = {
    "events": Detector.read,
    "windows": Detector.window_verdicts,
    "turns": Detector.verdict_turns,
    "blocklist": lambda detector: detector.blocklist.live(),
    "additions": lambda detector: detector.blocklist.additions(),
    "quarantine": lambda detector: detector.quarantine.read(),
    "late": lambda detector: detector.late.read(),
    "progress": Detector.progress,
}

DOWNSTREAM_JOBS = {
    "alerts": ClosedWindowAlerts,
    "counts": GuardedWindowCounts,
    "dedup": Deduplication,
    "sessions": Sessions,
    "clicks": ClickMatching,
    "heavy": HeavyHitters,
    "delay": ArrivalDelay,
    "enforce": Enforcement,
    "scores": WindowScoring,
}


def list_queries() -> None:
    """List the named queries."""
    for name, query in catalog().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on an archive folder."""
    query = catalog()[args.query]
    query_params = inspect.signature(query).parameters
    options = dict(args.option)
    if args.output:
        options["output"] = args.output
    if args.settings or args.set:
        defaults = (
            query_params["settings"].default if "settings" in query_params else DEFAULTS
        )
        options["settings"] = settings_from_args(args, defaults)
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(f"{args.query} takes no {' or '.join(sorted(unsupported))}")
    for name, raw_value in args.option:
        param_type = type(query_params[name].default)
        parse = {bool: json.loads, type(None): str}.get(
            param_type, getattr(param_type, "fromisoformat", param_type)
        )
        options[name] = parse(raw_value)
    return query(spark, args.tables, **options)


def generate(spark: SparkSession, args: Arguments) -> None:
    """Generate synthetic traffic logs with known bots; in live mode, write one log per trigger."""
    traffic_config = synthetic.TrafficConfig(
        args.bots, args.users, args.rate, args.seed
    )
    start = int(time.time()) if args.start is None else args.start
    if not args.live:
        events = synthetic.generate(spark, traffic_config, start, args.seconds)
        spool.write_log(events, args.spool, start)
        return
    interval = max(trigger_from_args(args, SPOOL_TRIGGER_SECONDS), 1)
    events = synthetic.generate_stream(
        spark, traffic_config, start, args.seconds, advance=interval
    )
    with LogWriter(spark, new_folder(spark), trigger_seconds=interval) as writer:
        writer.start(events, args.spool, first_number=start).wait()


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish log lines from a spool folder to the topic and show the files that failed."""
    trigger = trigger_from_args(args, SPOOL_TRIGGER_SECONDS)
    with SpoolIngest(spark, args.output, trigger_seconds=trigger) as job:
        job.start(spool_from_args(args), topic_from_args(args)).wait()
    return job.unreadable_files()


def detect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming detector on the topic and show the keyed event table."""
    method = METHODS[args.method]
    with Detector(
        spark,
        args.output,
        settings_from_args(args),
        trigger_from_args(args, method.usual_trigger_seconds),
        method=method,
        live=args.live,
        set_aside_invalid=args.set_aside_invalid,
        reset=args.reset,
        event_store=event_store_from_args(args),
        blocklist_store=blocklist_store_from_args(args),
    ) as detector:
        detector.start(topic_from_args(args)).wait()
    return detector.read()


def deploy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run ingestion and the main detector together and show the blocklist entries."""
    detector = run_deployment(
        spark,
        spool_from_args(args),
        args.output,
        settings_from_args(args),
        topic_from_args(args),
        trigger_from_args(args, SPOOL_TRIGGER_SECONDS),
        reset=args.reset,
        event_store=event_store_from_args(args),
        blocklist_store=blocklist_store_from_args(args),
    )
    return detector.blocklist.entries()


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a downstream streaming job on a detector's ingested events and show its result."""
    detector = Detector.open(spark, args.detector)
    inputs = [detector.events.read_stream().drop("batch_id")]
    if DOWNSTREAM_JOBS[args.stream] is Enforcement:
        inputs.append(detector.blocklist.entries)
    settings = settings_from_args(args, detector.settings)
    trigger = trigger_from_args(args, 0)
    with DOWNSTREAM_JOBS[args.stream](spark, args.output, settings, trigger) as job:
        job.start(*inputs).wait()
    return job.read()


def share_blocklist(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run all three methods on a detector's events, then show the shared blocklist they update."""
    detector = Detector.open(spark, args.detector)
    blocklist = SharedBlocklist(spark, args.store)
    settings = settings_from_args(args, detector.settings)
    trigger = trigger_from_args(args, 0)
    with SharedBlocklistJob(spark, args.output, settings, trigger) as job:
        job.start(detector.events.read_stream().drop("batch_id"), blocklist).wait()
    return blocklist.entries()


def look_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the active entry for an IP address in a shared blocklist."""
    return SharedBlocklist(spark, args.store).look_up(args.ip, args.at)


def health(spark: SparkSession, args: Arguments) -> DataFrame:
    """Monitor and show topic volume, rejects and lag per partition and 10-minute window."""
    trigger = trigger_from_args(args, MINUTE)
    with IngestHealth(spark, args.output, settings_from_args(args), trigger) as job:
        job.start(topic_from_args(args)).wait()
    return job.read()


def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one of a streaming detector's outputs, even while the detector is running."""
    return DETECTOR_VIEWS[args.view](Detector.open(spark, args.output))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a streaming detector's event table to keep reads fast."""
    Detector.open(spark, args.output).compact()


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a streaming detector's late events into its table and show the corrections."""
    return Detector.open(spark, args.output, event_store_from_args(args)).backfill()


def detect_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the main detector as a batch job on a folder of logs and show the labelled events."""
    lines = spool.read_logs(spark, args.logs)
    return detect_in_logs(lines, args.output, settings_from_args(args))


def validate_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load logs whose records are all valid, reject the rest and show a per-file summary."""
    lines = spool.read_numbered_logs(spark, args.logs)
    return load_valid_files(lines, args.output, args.fail_fast)


def load_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one arrival date from the archive into the window verdict table and show the table."""
    verdicts = DailyVerdicts(spark, args.output, settings_from_args(args))
    verdicts.load(archive.read_events(spark, args.tables), args.date)
    return verdicts.read()


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score every IP address in an archive with the model saved by bot_classifier."""
    model = classifier.load_classifier(spark, args.model)
    events = archive.read_events(spark, args.tables)
    features = classifier.address_features(events, settings_from_args(args))
    return classifier.score_features(features, model)
