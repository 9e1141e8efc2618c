"""Synthetic click traffic with known bots, for load tests and end-to-end deployment checks.

Pseudorandom values are derived by hashing the seed and the event's sequence number, so the
output is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.addresses import BOT_NETWORK, USER_NETWORK, id_to_ip
from clicksieve.functions.times import floor_divide

# Sender behavior: bots visit twice as many categories as users and mostly send clicks.
FIRST_CATEGORY = 1000
USER_CATEGORIES, BOT_CATEGORIES = 10, 20
USER_CLICK_PERCENT, BOT_CLICK_PERCENT = 25, 75
BOT_PERIOD_SECONDS = 2


@dataclass(frozen=True)
class TrafficConfig:
    """Settings for the traffic generator.

    Each second, ``users_per_second`` distinct users send an event. Bots send at a fixed interval.
    """

    bots: int = 1
    users: int = 1000
    users_per_second: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.users_per_second <= self.users or self.bots < 0:
            raise ValueError(f"impossible numbers of senders: {self}")

    @property
    def slots(self) -> int:
        """The maximum number of events per second."""
        return self.users_per_second + self.bots


def generate(
    spark: SparkSession, config: TrafficConfig, start: int, duration: int = 300
) -> DataFrame:
    """Generate ``duration`` seconds of events, beginning at epoch second ``start``."""
    return _events_from_sequence(spark.range(duration * config.slots), config, start)


def generate_stream(
    spark: SparkSession,
    config: TrafficConfig,
    start: int,
    seconds_per_batch: int,
    advance: int | None = None,
) -> DataFrame:
    """Generate an unbounded stream with ``seconds_per_batch`` seconds of events per micro-batch.

    By default, batches are contiguous and produce the same rows as :func:`generate`. With a
    smaller ``advance``, each starts that many seconds after the previous start, so they overlap.
    """
    rows_per_batch = max(seconds_per_batch * config.slots, 1)
    overlap = 0 if advance is None else seconds_per_batch - advance
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch
    )
    shifted_start = start - floor_divide("id", rows_per_batch) * overlap
    return _events_from_sequence(
        rate_stream.select(F.col("value").alias("id")), config, shifted_start
    )


def _events_from_sequence(
    ids: DataFrame, config: TrafficConfig, start: Column | int
) -> DataFrame:
    """Generate events by mapping sequential IDs to consecutive (second, slot) pairs."""
    second = F.col("second")
    slot = F.col("slot")
    num_slots = max(config.slots, 1)
    is_user = slot < config.users_per_second

    def random_int(salt: str, upper_bound: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{config.seed}/{salt}"), "id"), F.lit(upper_bound)
        )

    def first_user_id(slot_index: Column) -> Column:
        return floor_divide(slot_index * config.users, max(config.users_per_second, 1))

    # Each slot samples from a disjoint range of user IDs, so no user sends twice in one second.
    user_id = F.col("first") + random_int("user", F.col("next") - F.col("first"))
    ip = _sender_ip("sender", is_bot=~is_user)
    num_categories = F.when(is_user, USER_CATEGORIES).otherwise(BOT_CATEGORIES)
    click_percent = F.when(is_user, USER_CLICK_PERCENT).otherwise(BOT_CLICK_PERCENT)
    event_type = F.when(random_int("type", 100) < click_percent, "click").otherwise(
        "view"
    )
    return (
        ids.withColumn("second", start + floor_divide("id", num_slots))
        .withColumn("slot", F.pmod("id", num_slots))
        .filter((slot < config.slots) & (is_user | (second % BOT_PERIOD_SECONDS == 0)))
        .withColumns({"first": first_user_id(slot), "next": first_user_id(slot + 1)})
        .withColumn(
            "sender", F.when(is_user, user_id).otherwise(slot - config.users_per_second)
        )
        .select(
            ip.alias("ip"),
            F.timestamp_seconds(second).alias("event_time"),
            (FIRST_CATEGORY + random_int("category", num_categories))
            .cast("int")
            .alias("category_id"),
            event_type.alias("event_type"),
        )
    )


def _sender_ip(id_col: str, is_bot: Column) -> Column:
    return F.when(is_bot, id_to_ip(id_col, BOT_NETWORK)).otherwise(
        id_to_ip(id_col, USER_NETWORK)
    )
