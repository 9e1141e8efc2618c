"""Synthetic test archive with a high density of edge cases that are rare in ordinary data.

Timestamps cluster around window, day and time block boundaries. One hot event makes up a third of
all rows, IPs have overlapping activity that links them in chains, and values sit at the limits of
their types.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from clicksieve.sources.archive import TABLES
from tests.builders import START, create_arrow_table, at, event, record

PRODUCT_EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string"
)

ADDRESSES = ["", " a", "A", "é", "\U0001f600", "￮", "a,b", "192.0.2.01", "192.0.2.1\n"]
ADDRESSES += [f"192.0.2.{host}" for host in range(12)]
CATEGORIES = [-(2**31), -65, -64, -1, 0, 63, 64, 1000, 1064, 2**31 - 1]
EVENT_TYPES = (
    ["click"] * 6 + ["view"] * 3 + ["Click", "", "a\tb", 'say "hi"', "back\\slash"]
)
TIME_BOUNDARIES = [0, 7200, 43_200, 86_400, 172_800]
BOUNDARY_OFFSETS = [
    -1200,
    -601,
    -600,
    -599,
    -300,
    -60,
    -1,
    0,
    1,
    10,
    299,
    300,
    600,
    601,
    900,
    1500,
]
DELAYS = [
    -31,
    -20,
    -10.001,
    -10,
    -5,
    -0.001,
    0,
    0.0005,
    9.999,
    60,
    61,
    700,
    45_000,
    90_000,
]
# (event time, arrival time) pairs with clock skew of a minute, a minute +/- 1 ms, a day and decades.
CLOCK_LEADS = [
    (60, 0),
    (60, 0.001),
    (60, -0.001),
    (86_400, 0),
    (10**9, -5000),
    (10**9, -5000),
]

# Reviews at or after this cutoff belong to the holdout set.
HOLDOUT_SECONDS = 68 * 86_400


def write_archive(archive_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every archive table as Parquet, leaving those not in ``tables`` empty."""
    for name, schema in {**TABLES, "events": PRODUCT_EVENT_SCHEMA}.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    events = _generate_ad_events(rng)
    lines = _generate_raw_lines(rng, 600)
    addresses = sorted({row[0] for row in events if row[0] is not None})
    return {
        "ad_events": events,
        "unsynced_events": events
        + [event(sent, arrival=arrived) for sent, arrived in CLOCK_LEADS],
        "topic_messages": _generate_topic_messages(
            rng, lines[:150] + _generate_raw_lines(rng, 900)
        ),
        "log_lines": _build_log_line_rows(lines),
        "event_writes": _generate_event_writes(rng),
        "stored_events": _generate_stored_events(rng),
        "blocklist_entries": [
            (
                rng.choice(ADDRESSES[:8]),
                at(rng.randrange(2)),
                at(_time(rng) + n % 2 / 2),
            )
            for n in range(150)
        ],
        "ip_labels": [
            (
                ip,
                rng.choice([True, False, False, None]),
                at(HOLDOUT_SECONDS + rng.choice([-1, -1, 0])),
            )
            for ip in [*addresses[3:], "never seen"]
        ],
        "events": _generate_product_events(rng),
    }


def _time(rng: random.Random) -> int:
    return rng.choice(TIME_BOUNDARIES) + rng.choice(BOUNDARY_OFFSETS)


def _generate_ad_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        second, ip = _time(rng), rng.choice(ADDRESSES + ADDRESSES[:3] * 3)
        arrival = second + rng.choice(DELAYS)
        row = event(
            second, rng.choice(EVENT_TYPES), ip, rng.choice(CATEGORIES), arrival
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    intervals_by_ip = {
        "slow timer": [600] * 40 + [601] + [600] * 9,
        "fast timer": [97] * 200 + [3, 97] * 9,
    }
    for ip, intervals in intervals_by_ip.items():
        rows += [event(sum(intervals[:n]), "click", ip) for n in range(len(intervals))]
    for node in range(24):
        chain_ip = f"chain {rng.randrange(1000)} {node}"
        rows += [
            event(5000 + slot, "click", chain_ip, slot)
            for slot in range(4 * node, 4 * node + 12)
        ]
    for ip_index in range(4):
        rows += [
            event(5000 + slot, "view", f"twin {ip_index}", slot) for slot in range(12)
        ]
    rows += [event(-START, "click", "reset clock", arrival=5)] * 2
    rows += [
        (*row[:field], None, *row[field + 1 :])
        for field in range(4)
        for row in rows[:5]
    ]
    rows += [event(7199, "click", "hot", arrival=7185)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_raw_lines(rng: random.Random, count: int) -> list[tuple[str, float]]:
    """Generate (log line, arrival time) pairs, with about 20% of lines deliberately corrupted."""
    lines = []
    while len(lines) < count:
        second, ip = _time(rng), rng.choice(ADDRESSES[:7])
        line = record(second, rng.choice(EVENT_TYPES), ip, rng.choice(CATEGORIES))
        epoch = str(START + second)
        corrupt_lines = [
            "",
            "[]",
            line[:30],
            line + line,
            line.replace(epoch, f"{epoch}.9"),
            line.replace(epoch, f'"{epoch}"'),
            line.replace(epoch, f'"{at(second).isoformat()}"'),
            line.replace(epoch, f"{epoch}000"),
            line.replace('"ip"', '"IP"'),
            line.replace(": ", ":"),
        ]
        text = rng.choice(corrupt_lines) if rng.random() < 0.2 else f"{line},"
        lines += [(text, second + rng.choice(DELAYS))] * rng.choice([1] * 12 + [6, 11])
    return lines


def _generate_topic_messages(
    rng: random.Random, lines: list[tuple[str, float]]
) -> list[tuple]:
    offsets, rows = [0, 4000, 2**24 - 100], []
    for text, arrival in lines:
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 60 + [2, 4096, 2**33])
        quoted = json.dumps(text, ensure_ascii=False)
        value = rng.choice([quoted.encode()] * 20 + [text.encode(), None])
        rows.append(
            (offsets[partition], partition, "ad-events", None, value, at(arrival), 1)
        )
    return rows


def _build_log_line_rows(lines: list[tuple[str, float]]) -> list[tuple]:
    file_names = [
        "data1.json",
        "data007.json",
        "data1xjson",
        "é: b+c%20=[1].json",
        "data2.json",
        "1",
    ]
    rows = [
        (file_names[n // 50 % 6], n + 1, text, at(0))
        for n, (text, _) in enumerate(lines)
    ]
    rows += [("data5.json", 1, "é" * 512, at(0))]
    rows += [
        ("data6.json", 1, "short", at(0)),
        ("data6.json", 2, "é" * 512 + "x", at(0)),
    ]
    return [*rows, ("data3.json", 1, "", at(0)), ("data4.json", 1, record(0), at(0))]


def _generate_event_writes(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        batch = rng.randrange(70)
        second = rng.randrange(3)
        ip = rng.choice(ADDRESSES[:9])
        category = rng.choice([-1, 1000])
        key = ip, at(second), category, rng.choice(["click", "view"])
        verdict = rng.choice([True, False, None])
        rows.append(
            (batch, at(120 * batch), *key, at(rng.choice([300, 600, 900])), verdict)
        )
    return rows


def _generate_stored_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2024-01-01 00:00:00",
        "2024-01-01T00:00",
        "2024-01-01T00:00:00",
        str(START),
        "0",
    ]
    timestamps += ["2024-01-01 00:00", "2024-02-30 00:00:00", "2024-01-01 24:00:00"]
    timestamps += [f"{START}000", "null"]
    timestamps += [
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:01\n",
        "2024-09-29 03:00:00",
    ]
    return [
        (ip, category, timestamp, "view", rng.choice(["true", "false", "TRUE", None]))
        for ip in ADDRESSES[:4]
        for category in ["1000", "01000", "-1", "+1", "null", "2147483648", ""]
        for timestamp in timestamps
    ]


def _generate_product_events(rng: random.Random) -> list[tuple]:
    properties = [
        f'{{"k": {k}}}' for k in [*range(16), 2**63 - 1, 2**63, -1, 1.0, '"1"', "null"]
    ]
    properties += [
        "[]",
        '[{"k": 1}]',
        "{",
        '{"k": 1} x',
        '{"k": 1, "x": }',
        ' {"k": 2}\n',
        None,
    ]
    return [
        (
            event_id,
            at(_time(rng) + 0.5).replace(tzinfo=None),
            rng.choice([None, -1, 0, 254, 255, 2**62]),
            rng.choice([*EVENT_TYPES, None]),
            0.0,
            rng.choice(properties),
        )
        for event_id in range(400)
    ]
