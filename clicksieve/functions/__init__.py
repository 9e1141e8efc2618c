"""Column expressions. All use Spark built-ins, so they behave the same in batch and streaming."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def bit_mask(position: ColumnOrName) -> Column:
    """Return a 64-bit integer with one bit set. Only the low six bits of ``position`` are used."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), to_column(position))
