"""From an action log to per-user, per-item interest.

All operators take a log with columns ``user``, ``item`` and ``action``
(names are parameters) and aggregate with plain grouped aggregates, which
Spark combines map-side before the shuffle. That matters for the log's hot
keys: a crawler account holding a large share of all rows reaches the
shuffle as one partial row per map task and item, never as its raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.actions import (
    ACTION_WEIGHTS,
    action_bit,
    action_weight,
    is_usable_action,
    rating_from_mask,
)


def usable_actions(
    log: DataFrame, item: str = "item_key", action: str = "action", weights: Mapping[str, int] = ACTION_WEIGHTS
) -> DataFrame:
    """Rows that name an item and one of the tracked actions exactly."""
    return log.where(is_usable_action(item, action, weights))


def action_presence(log: DataFrame, user: str = "user_key", item: str = "item_key", action: str = "action") -> DataFrame:
    """Distinct (user, item, action) triples, each with n = 1.

    This is how the legacy preprocessing counter behaves: a repeated
    action never raises its count above one.
    """
    return log.groupBy(user, item, action).agg(F.lit(1).cast("bigint").alias("n"))


def action_counts(log: DataFrame, user: str = "user_key", item: str = "item_key", action: str = "action") -> DataFrame:
    """Occurrences of each (user, item, action) triple; repeats count each time."""
    return log.groupBy(user, item, action).agg(F.count(F.lit(1)).alias("n"))


def action_masks(
    log: DataFrame,
    user: str = "user_key",
    item: str = "item_key",
    action: str = "action",
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """One row per (user, item): ``mask``, one bit per distinct tracked action present."""
    return log.groupBy(user, item).agg(F.bit_or(action_bit(action, weights)).alias("mask"))


def weighted_ratings(
    log: DataFrame,
    user: str = "user_key",
    item: str = "item_key",
    action: str = "action",
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Rating per (user, item): the sum of the weights of the distinct actions present.

    Repeated rows and repeated actions add nothing. The log must already be
    restricted to usable rows.
    """
    masks = action_masks(log, user, item, action, weights)
    return masks.select(user, item, rating_from_mask("mask", weights).alias("rating"))


def weighted_ratings_from_counts(
    log: DataFrame,
    user: str = "user_key",
    item: str = "item_key",
    action: str = "action",
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Rating per (user, item): every usable row adds its action's weight."""
    return log.groupBy(user, item).agg(F.sum(action_weight(action, weights)).cast("bigint").alias("rating"))


def rating_from_counts(counts: DataFrame, user: str, item: str, weights: Mapping[str, int] = ACTION_WEIGHTS) -> DataFrame:
    """Weighted sum over an (user, item, action, n) count table."""
    return counts.groupBy(user, item).agg(
        F.sum(action_weight("action", weights) * F.col("n")).cast("bigint").alias("rating")
    )


def rating_changes(
    log: DataFrame, day: str, user: str = "user_key", item: str = "item_key", action: str = "action",
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """One row per pair and day on which its presence rating rose: day, user, item, old_rating, new_rating.

    A pair's history is the first day of each of its actions, which one
    aggregate finds. The rating at the end of a day adds up the actions first
    seen by then.
    """
    first_days = [F.min(F.when(F.col(action) == name, F.col(day))).alias(f"_{k}") for k, name in enumerate(weights)]
    firsts = log.groupBy(user, item).agg(*first_days)
    changed = firsts.select("*", F.explode(F.array_distinct(F.array_compact(F.array(*[f"_{k}" for k in range(len(weights))])))).alias(day))

    def rating(until) -> F.Column:
        known = [F.when(until(F.col(f"_{k}"), F.col(day)), weight).otherwise(0) for k, weight in enumerate(weights.values())]
        return sum(known, F.lit(0)).cast("int")

    return changed.select(
        day, user, item, rating(lambda first, now: first < now).alias("old_rating"), rating(lambda first, now: first <= now).alias("new_rating")
    )


def user_profiles(
    log: DataFrame, user: str = "user_key", item: str = "item_key", action: str = "action",
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """One record per user: items maps each item to its action presence map and rating.

    The nesting is built from distinct (user, item) rows, so each user's
    record holds at most one entry per catalog item.
    """
    per_item = action_masks(log, user, item, action, weights)
    names = list(weights)
    entries = F.filter(
        F.array(*[
            F.when(F.col("mask").bitwiseAND(F.lit(1 << pos)) != 0,
                   F.struct(F.lit(name).alias("key"), F.lit(1).cast("bigint").alias("value")))
            for pos, name in enumerate(names)
        ]),
        lambda e: e.isNotNull(),
    )
    sorted_entries = F.array_sort(entries)
    value = F.struct(F.map_from_entries(sorted_entries).alias("actions"), rating_from_mask("mask", weights).alias("rating"))
    return per_item.groupBy(user).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(item).alias("key"), value.alias("value")))).alias("items")
    )


def seen_items(ratings: DataFrame, user: str = "user_key", item: str = "item_key") -> DataFrame:
    """Each user's distinct items, ascending in binary order."""
    return ratings.groupBy(user).agg(F.array_sort(F.collect_set(item)).alias("items"))


def user_history(ratings: DataFrame, users: DataFrame, user: str = "user_key") -> DataFrame:
    """All rating rows of the listed users; a user listed twice still gives each row once."""
    return ratings.join(users.select(user), on=user, how="left_semi")


def rating_matrix(
    ratings: DataFrame, items: Sequence[str], user: str = "user_key", item: str = "item_key",
    user_column: str = "userID",
) -> DataFrame:
    """One row per rated user, one column per listed item, 0 where unrated.

    Only for a bounded list of items: the long (user, item, rating) table is
    the scalable form.
    """
    wide = ratings.groupBy(user).pivot(item, list(items)).agg(F.first("rating"))
    cols = [F.coalesce(F.col(f"`{key}`"), F.lit(0)).cast("int").alias(key) for key in items]
    return wide.select(F.col(user).alias(user_column), *cols)
