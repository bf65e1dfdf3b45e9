"""Profiles of a rating table: one-row summaries, distributions and histograms.

Whole-table figures are single global aggregates (partial per task, one
final merge of a few numbers). Totals needed by a grouped result enter as
scalar subqueries, so no table is ever joined to a one-row side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _summary_columns(rating: str, rating_type: str) -> list[Column]:
    return [
        F.count(F.col(rating)).alias("n"),
        F.min(rating).cast(rating_type).alias("min_rating"),
        F.max(rating).cast(rating_type).alias("max_rating"),
        F.avg(F.col(rating).cast("double")).alias("mean_rating"),
        F.floor(F.avg(F.col(rating).cast("double"))).cast("bigint").alias("mean_floor"),
    ]


def rating_summary(ratings: DataFrame, rating: str = "rating", rating_type: str = "int") -> DataFrame:
    """Count, range, exact and floored mean and population standard deviation, in one row."""
    return ratings.agg(
        *_summary_columns(rating, rating_type),
        F.stddev_pop(F.col(rating).cast("double")).alias("stddev_pop"),
    )


def rating_median(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Exact median; the mean of the two middle values for an even count; null when empty.

    Spark's exact percentile keeps a count per distinct value, which stays
    small for ratings drawn from a short scale.
    """
    return ratings.agg(F.median(F.col(rating).cast("double")).alias("median_rating"))


def ratings_per_entity(ratings: DataFrame, user: str = "user_key", item: str = "item_key") -> DataFrame:
    """Average number of ratings per distinct user and per distinct item, exact and floored."""
    counted = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_items"),
    )
    per_user = F.try_divide(F.col("n_ratings").cast("double"), F.col("n_users"))
    per_item = F.try_divide(F.col("n_ratings").cast("double"), F.col("n_items"))
    return counted.select(
        "n_ratings", "n_users", "n_items",
        per_user.alias("ratings_per_user"), per_item.alias("ratings_per_item"),
        F.floor(per_user).cast("bigint").alias("per_user_floor"),
        F.floor(per_item).cast("bigint").alias("per_item_floor"),
    )


def full_profile(
    ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating", rating_type: str = "int",
    with_floors: bool = True,
) -> DataFrame:
    """Summary, median and ratings per user and item in one row, from one scan."""
    r = F.col(rating).cast("double")
    counted = ratings.agg(
        *_summary_columns(rating, rating_type),
        F.median(r).alias("median_rating"),
        F.stddev_pop(r).alias("stddev_pop"),
        F.count_distinct(user).alias("_users"),
        F.count_distinct(item).alias("_items"),
    )
    per_user = F.try_divide(F.col("n").cast("double"), F.col("_users"))
    per_item = F.try_divide(F.col("n").cast("double"), F.col("_items"))
    cols = [
        "n", "min_rating", "max_rating", "mean_rating", "mean_floor", "median_rating", "stddev_pop",
        per_user.alias("ratings_per_user"), per_item.alias("ratings_per_item"),
    ]
    if with_floors:
        cols += [F.floor(per_user).cast("bigint").alias("per_user_floor"), F.floor(per_item).cast("bigint").alias("per_item_floor")]
    return counted.select(*cols)


def rating_distribution(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Count of each rating value and its share of all ratings."""
    counts = ratings.groupBy(rating).agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per distinct rating value, so the total
    # over it is a small global window, not a window over the ratings.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(rating, "n", (F.col("n") / total).alias("share"))


def activity_counts(ratings: DataFrame, by: str = "user_key", of: str = "item_key") -> DataFrame:
    """Number of distinct ``of`` values per ``by`` value (ratings per user, or per item)."""
    return ratings.groupBy(by).agg(F.count_distinct(of).alias("n_ratings"))


def activity_histogram(counts: DataFrame, value: str = "n_ratings", bins: int = 200) -> DataFrame:
    """Equal-width histogram of integer counts over [min, max], the last bin closed.

    A value x falls in bin floor((x - lo) * bins / (hi - lo)), computed in
    integers and capped at bins - 1. When every value is equal the range is
    widened by 0.5 each way and all values land in the middle bin. All bins
    are returned, empty ones included; there are no rows without values.
    density = n / (total * width), so density times width sums to 1.
    """
    spark = counts.sparkSession
    stats = counts.agg(
        F.min(value).cast("long").alias("lo"), F.max(value).cast("long").alias("hi"), F.count(F.lit(1)).alias("total")
    )
    # One struct-valued scalar subquery; Spark evaluates it once and reuses it.
    s = stats.select(F.struct("lo", "hi", "total")).scalar()
    lo_i, hi_i, total = s["lo"], s["hi"], s["total"]
    same = hi_i == lo_i
    lo = F.when(same, lo_i - 0.5).otherwise(lo_i.cast("double"))
    hi = F.when(same, hi_i + 0.5).otherwise(hi_i.cast("double"))
    width = (hi - lo) / F.lit(float(bins))
    x = F.col(value).cast("long")
    bin_of = F.when(same, F.lit(bins // 2)).otherwise(
        F.least(F.floor((x - lo_i) * F.lit(bins) / (hi_i - lo_i)).cast("int"), F.lit(bins - 1))
    )
    filled = counts.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # Both sides have at most `bins` rows.
    hist = grid.join(F.broadcast(filled), "bin", "left").where(total > 0)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return hist.select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        n.alias("n"),
        (n / (total * width)).alias("density"),
    )


def key_cardinality(
    df: DataFrame, source: str, keys: dict[str, Column], approximate: bool = False, rsd: float = 0.01
) -> DataFrame:
    """Row count, null count and distinct non-null count of each key, one row per key.

    All keys of one table are measured in a single scan. With
    ``approximate`` the distinct count is a HyperLogLog++ estimate.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, expr in keys.items():
        aggs.append(F.count_if(expr.isNull()).alias(f"null__{name}"))
        if approximate:
            aggs.append(F.approx_count_distinct(expr, rsd).cast("double").alias(f"distinct__{name}"))
        else:
            aggs.append(F.count_distinct(expr).alias(f"distinct__{name}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("key_name"), F.col(f"null__{name}").alias("n_null"),
                 F.col(f"distinct__{name}").alias("n_distinct"))
        for name in keys
    ])).alias("k")
    return wide.select(F.lit(source).alias("source"), "n_rows", rows).select(
        "source", "k.key_name", "n_rows", "k.n_null", "k.n_distinct"
    )
