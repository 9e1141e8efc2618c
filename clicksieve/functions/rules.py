"""The three bot rules, based on the metrics ``amount``, ``clicks``, ``views``, ``categories``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.config import Rules
from clicksieve.functions import ColumnOrName, to_column

COUNT_COLUMNS = ("amount", "clicks", "views")
METRIC_COLUMNS = (*COUNT_COLUMNS, "categories")
RULE_FLAGS = ("by_volume", "by_ratio", "by_categories")


def is_click() -> Column:
    return F.col("event_type") == "click"


def is_view() -> Column:
    return F.col("event_type") == "view"


def event_weights(event_count: Column | int = 1) -> dict[str, Column]:
    """Return the contribution to each count of a row that represents ``event_count`` events.

    Every event type counts towards ``amount``. Only exact matches of ``click`` and ``view`` count
    towards ``clicks`` and ``views``.
    """
    return {
        "amount": F.lit(event_count),
        "clicks": F.when(is_click(), event_count).otherwise(0),
        "views": F.when(is_view(), event_count).otherwise(0),
    }


def event_counts() -> list[Column]:
    """Return aggregate expressions for ``amount``, ``clicks`` and ``views`` over event rows."""
    return [F.sum(weight).alias(name) for name, weight in event_weights().items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum partial counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in columns]


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(to_column(condition), to_column(value))), F.lit(0))


def click_view_ratio(
    clicks: ColumnOrName = "clicks", views: ColumnOrName = "views"
) -> Column:
    """Return clicks per view, or null if there are no views."""
    return F.try_divide(clicks, views)


def by_volume(rules: Rules, event_count: ColumnOrName = "amount") -> Column:
    return to_column(event_count) > rules.max_events


def by_ratio(
    rules: Rules, clicks: ColumnOrName = "clicks", views: ColumnOrName = "views"
) -> Column:
    """Return whether the click/view ratio exceeds its threshold, or null if there are no views."""
    return click_view_ratio(clicks, views) > rules.max_ratio


def by_categories(rules: Rules, categories: ColumnOrName = "categories") -> Column:
    return to_column(categories) > rules.max_categories


def is_bot(
    rules: Rules,
    event_count: ColumnOrName = "amount",
    clicks: ColumnOrName = "clicks",
    views: ColumnOrName = "views",
    categories: ColumnOrName = "categories",
) -> Column:
    """Return true if any rule fires. A null ratio does not fire, so the result is never null."""
    any_rule_fired = (
        by_volume(rules, event_count)
        | by_ratio(rules, clicks, views)
        | by_categories(rules, categories)
    )
    return F.coalesce(any_rule_fired, F.lit(False))


def verdict_columns(rules: Rules) -> dict[str, Column]:
    """Return the click/view ratio, per-rule flags and combined verdict for ``withColumns``."""
    return {
        "rate": click_view_ratio(),
        "by_volume": by_volume(rules),
        "by_ratio": by_ratio(rules),
        "by_categories": by_categories(rules),
        "is_bot": is_bot(rules),
    }
