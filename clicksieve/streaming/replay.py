"""Replay archived rows into a running job in chronological order, one period at a time."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.times import floor_divide
from clicksieve.storage.files import numbered_folders
from clicksieve.storage.tables import Journal, stage
from clicksieve.streaming.job import StreamJob


class ReplayFeed:
    """Rows partitioned by a time column into periods of ``seconds`` and staged for ``journal``.

    All partitions are staged in one parallel write. Empty periods produce no batch.
    """

    def __init__(
        self, rows: DataFrame, time: str, seconds: int, journal: Journal
    ) -> None:
        period = floor_divide(F.unix_seconds(time), seconds).alias("period")
        staging_path = stage(
            rows.select(*journal.schema.names, period), journal.path, ["period"]
        )
        period_ids = numbered_folders(journal.spark, staging_path, "period")
        self.journal = journal
        self.folders = [
            f"{staging_path}/period={period_id}" for period_id in period_ids
        ]

    @classmethod
    def beside(
        cls, job: StreamJob, rows: DataFrame, time: str, seconds: int
    ) -> ReplayFeed:
        """Create a feed with its own journal in the job's output directory."""
        return cls(
            rows,
            time,
            seconds,
            Journal(job.spark, f"{job.output}/by_{time}", rows.schema),
        )


def replay(job: StreamJob, *feeds: ReplayFeed) -> None:
    """Replay the feeds round-robin, processing each period as one micro-batch."""
    rounds = itertools.zip_longest(*(feed.folders for feed in feeds))
    for batch_id, folders in enumerate(rounds):
        for feed, folder in zip(feeds, folders):
            if folder is not None:
                feed.journal.adopt(folder, batch_id)
                job.catch_up()
