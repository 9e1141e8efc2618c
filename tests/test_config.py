from __future__ import annotations

import pytest

from clicksieve import DEFAULTS, Gate, Rules, Settings, Windows


def test_settings_json_round_trip():
    settings = Settings(
        Rules(20, 2.5, 7), Windows(60, 20), gate=Gate(lookback=5), lateness=None
    )
    assert Settings.from_json(settings.to_json()) == settings


def test_partial_config_uses_defaults_for_missing_keys():
    config_json = '{"rules": {"max_events": 1000}, "arrival_windows": {"length": 20}}'
    settings = Settings.from_json(config_json)
    assert settings.rules == Rules(1000, 3, 5)
    assert settings.arrival_windows == Windows(20, 5)


@pytest.mark.parametrize(
    "changes",
    [
        {"windows": {"slide": 7}},
        {"windows": {"slide": 0}},
        {"rules": {"max_events": -1}},
        {"rules": {"max_event": 1}},
        {"rules": 5},
        {"gate": {"step": 0}},
        {"blocklist_ttl": 0},
        {"lateness": -1},
        {"latenes": 1},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        DEFAULTS.updated(changes)
