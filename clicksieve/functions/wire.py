"""The wire format: one JSON record per log line, encoded as a JSON string in a topic message."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions import ColumnOrName, to_column

# By default, Spark accepts single quotes and NaN, which are not standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parsers strip backslashes, so this key cannot collide with one supplied by a sender.
END_MARKER = "\\end"


def decode_payload(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(to_column(value).cast("string"))


def strip_backslashes(text: ColumnOrName) -> Column:
    """Remove all backslashes to undo nested transport escaping. This also affects real escapes."""
    return F.replace(text, F.lit("\\"))


def object_span(text: ColumnOrName) -> Column:
    """Extract the first ``{`` through the last ``}``, dropping outer brackets, commas and quotes.

    Returns an empty string if there is no match. The regex is anchored, so it runs in linear time.
    """
    return F.regexp_extract(text, r"(?s)^[^{]*+(\{.*\})", 1)


def add_end_marker(text: ColumnOrName) -> Column:
    """Insert the :data:`END_MARKER` key before the final closing brace to detect trailing content.

    Spark stops parsing after the first JSON object. That object contains the marker if and only
    if it extends to the end of the text.
    """
    marker_suffix = f",{json.dumps(END_MARKER)}:true}}"
    return F.regexp_replace(text, r"\}\s*+\z", marker_suffix.replace("\\", "\\\\"))


def variant_scalar_type(value: Column) -> Column:
    """Return the Spark type name, without precision, of a variant holding a JSON string or number.

    Returns null for objects and arrays. Inferring the schema of a deeply nested value would
    overflow the stack, so a single malicious message could block a job permanently.
    """
    is_scalar = (
        value.try_cast("binary").isNotNull() | value.try_cast("double").isNotNull()
    )
    return F.when(is_scalar, F.substring_index(F.schema_of_variant(value), "(", 1))


def cast_variant_if_type(value: Column, expected_type: str, target_type: str) -> Column:
    """Cast a variant to ``target_type`` if its :func:`variant_scalar_type` is ``expected_type``.

    Returns null if the type differs or the cast fails.
    """
    return F.when(
        variant_scalar_type(value) == expected_type, value.try_cast(target_type)
    )


def quote_json(text: ColumnOrName) -> Column:
    """Encode text as a JSON string, escaping only quotes, backslashes and control characters."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unquote_json(text: ColumnOrName) -> Column:
    """Decode :func:`quote_json` output; return null unless the text is exactly one JSON string."""
    is_json_string = to_column(text).rlike(r'(?s)^\s*+"(?:[^"\\]++|\\.)*+"\s*+\z')
    strings = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS
    )
    return F.when(is_json_string, F.get(strings, 0))


def event_to_json() -> Column:
    """Serialize an event row to the JSON format that senders write."""
    return F.concat(
        F.lit('{"unix_time": '),
        F.unix_seconds("event_time").cast("string"),
        F.lit(', "category_id": '),
        F.col("category_id").cast("string"),
        F.lit(', "ip": '),
        quote_json("ip"),
        F.lit(', "type": '),
        quote_json("event_type"),
        F.lit("}"),
    )
