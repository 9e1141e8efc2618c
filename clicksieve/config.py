"""Thresholds and durations shared by every job. All durations are whole seconds."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, is_dataclass, replace
from typing import Any

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class Rules:
    """Thresholds per IP address and window. Exceeding any of them flags the IP as a bot."""

    max_events: int = 10
    max_ratio: float = 3
    max_categories: int = 5

    def __post_init__(self) -> None:
        if min(self.max_events, self.max_ratio, self.max_categories) < 0:
            raise ValueError(f"limits cannot be negative: {self}")


@dataclass(frozen=True)
class Windows:
    """Half-open, epoch-aligned sliding windows of ``length`` seconds, starting every ``slide``.

    A *pane* is the interval between consecutive window starts. Every window spans a whole number
    of panes.
    """

    length: int = 10 * MINUTE
    slide: int = 5 * MINUTE

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(f"length must be a positive multiple of slide: {self}")

    @property
    def panes(self) -> int:
        """Number of panes per window, which is also the number of windows containing an event."""
        return self.length // self.slide


@dataclass(frozen=True)
class Gate:
    """Batch interval (``step``) and the event-time range that each batch accepts.

    The range runs from ``lookback`` before the batch time to ``horizon`` after it, inclusive.
    """

    step: int = 10
    horizon: int = 10
    lookback: int = 0

    def __post_init__(self) -> None:
        if self.step <= 0 or min(self.horizon, self.lookback) < 0:
            raise ValueError(
                f"step must be positive and the range not negative: {self}"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration for bot detection and blocklist expiry.

    ``lateness`` is the watermark delay: how far behind the latest event time a stream closes its
    windows. With ``None``, windows never close, so no event is dropped and state grows unbounded.

    A single event with a far-future timestamp would advance the watermark and close the windows
    of every IP. To guard against this clock skew, a detector quarantines events whose event time
    is more than ``max_clock_lead`` after their arrival time. If it is ``None``, replays skip the
    check and live runs use :attr:`harmless_clock_lead`.
    """

    rules: Rules = Rules()
    windows: Windows = Windows()
    arrival_windows: Windows = Windows(length=10, slide=5)
    gate: Gate = Gate()
    lateness: int | None = MINUTE
    max_clock_lead: int | None = None
    blocklist_ttl: int = 10 * MINUTE

    def __post_init__(self) -> None:
        if self.blocklist_ttl <= 0:
            raise ValueError("blocklist_ttl must be positive")
        if self.lateness is not None and self.lateness < 0:
            raise ValueError("lateness cannot be negative")

    @property
    def harmless_clock_lead(self) -> int:
        """Forward clock skew that cannot close the last window containing a current event."""
        return max(self.windows.length - self.windows.slide, self.lateness or 0)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from JSON, using defaults for omitted fields."""
        return cls().updated(json.loads(text))

    def updated(self, overrides: dict) -> Settings:
        """Return a copy with nested overrides, such as ``{"rules": {"max_events": 20}}``."""
        return _apply_overrides(self, overrides)


def _apply_overrides(config: Any, overrides: object) -> Any:
    if not isinstance(overrides, dict) or not overrides.keys() <= vars(config).keys():
        raise ValueError(
            f"{overrides!r} does not fit the settings {', '.join(vars(config))}"
        )
    values = {
        name: (
            _apply_overrides(current, override)
            if is_dataclass(current := getattr(config, name))
            else override
        )
        for name, override in overrides.items()
    }
    return replace(config, **values)


DEFAULTS = Settings()

# For replays of a finite archive that have to count every event.
UNBOUNDED_LATENESS_SETTINGS = Settings(lateness=None)
