"""Lenient and strict parsers that convert raw text to typed events.

Both parsers strip all backslashes, extract the span from the first ``{`` to the last ``}`` and
parse it as JSON. They keep every input row and add the four event columns and ``reason``, which is
null for an accepted row and otherwise one of:

* ``no_object``: the text is null or has no such span;
* ``malformed``: the span is not valid JSON, or a field has the wrong type;
* ``missing_field``: one of the four fields is absent or null.

Keys are case-sensitive, duplicate keys take the last value, and extra keys are ignored.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from clicksieve.functions import ColumnOrName, wire
from clicksieve.functions.times import from_epoch_seconds, parse_iso_timestamp
from clicksieve.schemas import EVENT_KEY

NO_OBJECT = "no_object"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

# Field names in the wire format. They are read as variants to preserve each value's JSON type;
# a typed schema would silently coerce the number 5 to the IP address "5".
_WIRE_FIELDS = ("unix_time", "category_id", "ip", "type")

# Nearly all records match the producers' exact layout. Their fields can be extracted by
# position, which is much cheaper than running a JSON parser.
_FAST_PATH_PATTERN = (
    r'^\{"unix_time": [1-9][0-9]{0,9}, "category_id": [1-9][0-9]{0,8}, '
    r'"ip": "[^"\x00-\x1f]*+", "type": "[^"\x00-\x1f]*+"\}\z'
)

# Backslashes are stripped before parsing, so this name cannot collide with an input key.
_CORRUPT_RECORD_COLUMN = "\\corrupt"

_RECORD_SCHEMA = StructType(
    [StructField(name, VariantType()) for name in _WIRE_FIELDS]
    + [
        StructField(wire.END_MARKER, BooleanType()),
        StructField(_CORRUPT_RECORD_COLUMN, StringType()),
    ]
)


def parse_lenient(rows: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse the first JSON object in each span, ignoring trailing content.

    ``unix_time`` may be integer epoch seconds or an ISO-8601 timestamp.
    """
    return _parse(rows, text, _integer_or_iso_seconds, whole_span=False)


def parse_strict(rows: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse each span, requiring it to be exactly one JSON object.

    ``unix_time`` must be numeric epoch seconds; fractional seconds are truncated.
    """
    return _parse(rows, text, _numeric_seconds, whole_span=True)


def is_accepted() -> Column:
    return F.col("reason").isNull()


def is_invalid() -> Column:
    """Return whether a record is invalid. Text with no JSON object does not count as a record."""
    return F.coalesce(F.col("reason") != NO_OBJECT, F.lit(False))


def fail_on_invalid(parsed: DataFrame, position: Column) -> DataFrame:
    """Fail the job on an invalid record, reporting its ``position`` in the error."""
    error = F.raise_error(
        F.concat(F.lit("invalid record at "), position, F.lit(": "), "reason")
    )
    return parsed.withColumn(
        "reason", F.when(is_invalid(), error).otherwise(F.col("reason"))
    )


def _parse(
    rows: DataFrame,
    text: ColumnOrName,
    parse_seconds: Callable[[Column], Column],
    whole_span: bool,
) -> DataFrame:
    """Parse ``text``, wrapping each step in a single-element generator so it runs once per row.

    Catalyst would inline a plain projection into every downstream filter that references it.
    """
    span = F.col("_span")
    fast_path = F.when(span.rlike(_FAST_PATH_PATTERN), F.array(_parse_fast_path(span)))
    fallback = F.when(span != "", _parse_json(span, parse_seconds, whole_span))
    no_object = F.array(_result_struct(reason=F.lit(NO_OBJECT)))
    return (
        rows.withColumn(
            "_span", F.explode(F.array(wire.object_span(wire.strip_backslashes(text))))
        )
        .withColumn("_usual", F.explode(F.array(fast_path)))
        .select(*rows.columns, F.inline(F.coalesce("_usual", fallback, no_object)))
    )


def _parse_fast_path(span: Column) -> Column:
    def extract_number(position: int) -> Column:
        return F.substring_index(F.substring_index(span, ",", position), " ", -1)

    def extract_string(quotes_from_end: int) -> Column:
        return F.substring_index(F.substring_index(span, '"', -quotes_from_end), '"', 1)

    return _result_struct(
        event_time=F.timestamp_seconds(extract_number(1).try_cast("long")),
        category_id=extract_number(2).try_cast("int"),
        ip=extract_string(6),
        event_type=extract_string(2),
    )


def _parse_json(
    span: Column, parse_seconds: Callable[[Column], Column], whole_span: bool
) -> Column:
    """Parse JSON into a one-element result array. A lambda keeps this rare path out of codegen."""

    def validate_record(record: Column) -> Column:
        fields = unix_time, category, ip, event_type = [
            record[name] for name in _WIRE_FIELDS
        ]
        values = {
            "event_time": from_epoch_seconds(parse_seconds(unix_time)),
            "category_id": wire.cast_variant_if_type(category, "BIGINT", "int"),
            "ip": wire.cast_variant_if_type(ip, "STRING", "string"),
            "event_type": wire.cast_variant_if_type(event_type, "STRING", "string"),
        }
        null_checks = [value.isNull() for value in values.values()]
        errors = [
            _is_present(field) & is_null for field, is_null in zip(fields, null_checks)
        ]
        errors.append(record[_CORRUPT_RECORD_COLUMN].isNotNull())
        if whole_span:
            errors.append(record[wire.END_MARKER].isNull())
        reason = F.when(_any(errors), MALFORMED).when(_any(null_checks), MISSING_FIELD)
        return _result_struct(**values, reason=reason)

    document = wire.add_end_marker(span) if whole_span else span
    options = {
        **wire.STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.transform(
        F.array(F.from_json(document, _RECORD_SCHEMA, options)), validate_record
    )


def _result_struct(**fields: Column) -> Column:
    return F.struct(
        *(fields.get(name, F.lit(None)).alias(name) for name in (*EVENT_KEY, "reason"))
    )


def _any(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _integer_or_iso_seconds(value: Column) -> Column:
    timestamp = parse_iso_timestamp(
        wire.cast_variant_if_type(value, "STRING", "string")
    )
    return F.coalesce(
        wire.cast_variant_if_type(value, "BIGINT", "long"), F.unix_seconds(timestamp)
    )


def _numeric_seconds(value: Column) -> Column:
    is_number = wire.variant_scalar_type(value).isin("BIGINT", "DECIMAL", "DOUBLE")
    return F.when(is_number, value.try_cast("long"))
