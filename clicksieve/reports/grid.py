"""Parameter grid for evaluating several settings in a single pass over the data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ParameterGrid:
    """A short, fixed list of settings, each a tuple of values for the columns ``names``."""

    def __init__(
        self, names: Sequence[str], settings: Iterable[Sequence[object]]
    ) -> None:
        self.names = list(names)
        self.settings = list(dict.fromkeys(map(tuple, settings)))

    def expand(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per setting. Aggregate first to limit the output size."""
        return df.select("*", self._generator())

    def complete(self, counts: DataFrame) -> DataFrame:
        """Return one row per setting, filling missing counts with zero."""
        settings = counts.sparkSession.range(1, numPartitions=1).select(
            self._generator()
        )
        return settings.join(counts, self.names, "left").fillna(0)

    def _generator(self) -> Column:
        structs = (
            F.struct(
                *(F.lit(value).alias(name) for name, value in zip(self.names, setting))
            )
            for setting in self.settings
        )
        return F.inline(F.array(*structs))
