"""Queries that populate, expire, audit and enforce blocklist entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import DEFAULTS, Settings
from clicksieve.jobs import maintenance
from clicksieve.operators import blocklist as listing
from clicksieve.operators.bloom import build_filter
from clicksieve.reports.summaries import screen_addresses
from clicksieve.sources import archive
from clicksieve.storage.tables import publish
from clicksieve.storage.workspace import new_folder
from clicksieve.streaming.shared_blocklist import SharedBlocklist, SharedBlocklistJob


def blocklist_history(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the full blocklist history from the archived events."""
    return listing.blocklist_history(archive.read_events(spark, tables), settings)


def blocklist_ttl(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild a run's entries from its labelled events; an IP can be re-added after TTL expiry."""
    return listing.new_entries(
        _read_event_writes(spark, tables), settings.blocklist_ttl
    )


def blocklist_put_if_absent(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Insert a run's flagged IPs into the blocklist unless they already have an active entry."""
    writes = _read_event_writes(spark, tables)
    entries = _read_entries(spark, tables)
    output = output or new_folder(spark)
    return maintenance.merge_blocklist(writes, entries, output, settings.blocklist_ttl)


def blocklist_expiry_sweep(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Remove expired entries and publish the currently blocklisted IPs."""
    output = output or new_folder(spark)
    return maintenance.sweep_blocklist(
        _read_entries(spark, tables), output, settings.blocklist_ttl
    )


def blocklist_size_timeline(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the blocklisted IPs at each minute, for sizing the serving store."""
    return listing.size_timeline(_read_entries(spark, tables), settings.blocklist_ttl)


def sink_consistency_audit(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find IPs that were flagged in the event table while they had no active blocklist entry."""
    writes = _read_event_writes(spark, tables)
    entries = _read_entries(spark, tables)
    return listing.find_unlisted_flagged_ips(writes, entries, settings.blocklist_ttl)


def approx_blocklist_screen(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check all IPs against a stored Bloom filter of every IP that was ever blocklisted."""
    bloom_filter = build_filter(_read_entries(spark, tables), "ip")
    stored_filter = publish(bloom_filter, f"{output or new_folder(spark)}/ever_listed")
    return screen_addresses(archive.read_events(spark, tables), stored_filter)


def publish_shared_blocklist(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run all three detectors into a shared blocklist in folder ``store`` and return its entries."""
    output = output or new_folder(spark)
    blocklist = SharedBlocklist(spark, store or f"{output}/blocklist")
    SharedBlocklistJob(spark, output, settings).start(
        archive.stream_events(spark, tables), blocklist
    )
    return blocklist.entries()


def _read_entries(spark: SparkSession, tables: str) -> DataFrame:
    return archive.read(spark, tables, "blocklist_entries")


def _read_event_writes(spark: SparkSession, tables: str) -> DataFrame:
    return archive.read(spark, tables, "event_writes")
