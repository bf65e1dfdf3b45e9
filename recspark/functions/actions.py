"""Column expressions for the action log.

An action row is usable when it names an item and one of the tracked
actions, spelled exactly. Interest in an item is the sum of the weights of
the actions a user took on it. Each tracked action also owns one bit, so the
distinct actions of a user-item pair fold into one integer with ``bit_or``:
a single partial aggregate instead of a distinct followed by a sum.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tracked actions and the interest weight of each, lightest first.
ACTION_WEIGHTS: dict[str, int] = {"view": 1, "deep_view": 2, "comment": 3, "collect": 4, "share": 5}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_tracked_action(action: str | Column = "action", weights: Mapping[str, int] = ACTION_WEIGHTS) -> Column:
    """True when the action is exactly one of the tracked names (case and spaces matter)."""
    return _col(action).isin(list(weights))


def is_usable_action(
    item: str | Column = "item_key", action: str | Column = "action", weights: Mapping[str, int] = ACTION_WEIGHTS
) -> Column:
    """A log row that names an item and a tracked action.

    Null for a null action, which a filter treats as false; kept as a plain
    conjunction so that both parts are pushed into the Parquet scan.
    """
    return _col(item).isNotNull() & is_tracked_action(action, weights)


def action_weight(action: str | Column = "action", weights: Mapping[str, int] = ACTION_WEIGHTS) -> Column:
    """The interest weight of a tracked action; null for any other value."""
    expr = None
    for name, weight in weights.items():
        expr = (F.when if expr is None else expr.when)(_col(action) == name, F.lit(weight))
    return expr


def action_bit(action: str | Column = "action", weights: Mapping[str, int] = ACTION_WEIGHTS) -> Column:
    """A one-bit integer per tracked action, in the order of ``weights``."""
    expr = None
    for pos, name in enumerate(weights):
        expr = (F.when if expr is None else expr.when)(_col(action) == name, F.lit(1 << pos))
    return expr


def rating_from_mask(mask: str | Column, weights: Mapping[str, int] = ACTION_WEIGHTS) -> Column:
    """Sum of the weights of the actions whose bits are set in ``mask``, as int."""
    total = F.lit(0)
    for pos, weight in enumerate(weights.values()):
        total = total + F.when((_col(mask).bitwiseAND(F.lit(1 << pos))) != 0, F.lit(weight)).otherwise(F.lit(0))
    return total.cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
