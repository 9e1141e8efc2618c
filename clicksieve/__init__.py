"""Bot detection for advertising click logs, in batch or as a stream, on Apache Spark."""

from clicksieve.config import DEFAULTS, Gate, Rules, Settings, Windows

__all__ = ["DEFAULTS", "Gate", "Rules", "Settings", "Windows"]
