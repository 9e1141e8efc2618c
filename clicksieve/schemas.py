"""Schemas and keys of the records exchanged between jobs."""

# Events have no ID, so these four fields form a composite key.
EVENT_KEY = ("ip", "event_time", "category_id", "event_type")

# The equivalent key in the string-typed event table.
TEXT_KEY = ("ip_address", "category_id", "unix_time", "event_type")

EVENT = "ip string, event_time timestamp, category_id int, event_type string"

RECEIVED_EVENT = f"{EVENT}, arrival_time timestamp"

MESSAGE = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_key binary, msg_value binary, "
    "arrival_time timestamp, timestamp_type int"
)

LOG_LINE = "file_name string, line_no bigint, line_text string, landed_at timestamp"

WINDOW_MEASURES = "ip string, window_end timestamp, amount bigint, clicks bigint, views bigint, categories int"

LABELLED_EVENT = f"batch_time timestamp, {EVENT}, window_end timestamp, is_bot boolean"

TEXT_EVENT = "ip_address string, category_id string, unix_time string, event_type string, is_bot string"

BLOCKLIST_ENTRY = "ip string, first_event_time timestamp, listed_at timestamp"

# Published entries include ``expires_at`` so downstream services do not need to know the TTL.
PUBLISHED_ENTRY = (
    "ip string, listed_at timestamp, expires_at timestamp, first_event_time timestamp"
)

ENTRY_KEY = ("ip", "listed_at")

IP_LABEL = "ip string, is_bot boolean, reviewed_at timestamp"
