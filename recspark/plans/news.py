"""Jobs over the raw action log, keyed by raw user and item keys.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. No dictionary is applied: keys are compared exactly, so a
lower-cased or space-prefixed user key is another user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.functions.actions import utc_date
from recspark.functions.text import before_first_comma
from recspark.operators import profile, ratings
from recspark.sources import tables

# The first five of the popular news items, in the column order of the wide rating matrix.
WIDE_MATRIX_ITEMS = ["100003", "100010", "100017", "100024", "100031"]


def usable_log(spark: SparkSession, folder: str) -> DataFrame:
    """The usable rows of the action log: an item and an exactly spelled tracked action."""
    return ratings.usable_actions(tables.news_actions(spark, folder))


def news_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Presence-weighted ratings per (user_key, item_key)."""
    return ratings.weighted_ratings(usable_log(spark, folder))


def action_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, item, action) triples with n = 1, as the legacy counter behaves."""
    return ratings.action_presence(usable_log(spark, folder))


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each user took each action on each item."""
    return ratings.action_counts(usable_log(spark, folder))


def weighted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Interest of each user in each item: the summed weights of the distinct actions taken."""
    return news_ratings(spark, folder)


def weighted_ratings_true_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Interest from true counts: every usable action row adds its weight."""
    return ratings.weighted_ratings_from_counts(usable_log(spark, folder))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per user: per item, its action presence map and rating."""
    return ratings.user_profiles(usable_log(spark, folder))


def seen_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's distinct acted-on items, ascending."""
    return ratings.seen_items(usable_log(spark, folder).select("user_key", "item_key"))


def target_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct target user keys: the text before each target line's first comma."""
    return tables.target_lines(spark, folder).select(before_first_comma("line").alias("user_key")).distinct()


def target_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """All weighted ratings of the target users."""
    return ratings.user_history(news_ratings(spark, folder), target_keys(spark, folder))


def rating_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated user, one column per listed popular item, 0 where unrated."""
    return ratings.rating_matrix(news_ratings(spark, folder), WIDE_MATRIX_ITEMS)


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, range, exact and floored mean and population deviation of the ratings."""
    return profile.rating_summary(news_ratings(spark, folder))


def rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of the ratings."""
    return profile.rating_median(news_ratings(spark, folder))


def ratings_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Average number of ratings per user and per item, with divisors counted from the data."""
    return profile.ratings_per_entity(news_ratings(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each rating value."""
    return profile.rating_distribution(news_ratings(spark, folder))


def action_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Usable log rows per tracked action and their share: the log's action mix."""
    return profile.rating_distribution(usable_log(spark, folder), rating="action").withColumnRenamed("n", "n_rows")


def user_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of items each user has rated."""
    return profile.activity_counts(usable_log(spark, folder), by="user_key", of="item_key")


def item_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of users who rated each item."""
    return profile.activity_counts(usable_log(spark, folder), by="item_key", of="user_key")


def user_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width 200-bin histogram of ratings per user."""
    return profile.activity_histogram(user_activity_counts(spark, folder), bins=200)


# Quantile levels reported by the one-pass rating quantile summary.
QUANTILE_LEVELS = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_rating_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate rating quantiles from one Greenwald-Khanna summary (rank error 1/accuracy)."""
    values = news_ratings(spark, folder).agg(
        F.percentile_approx(F.col("rating").cast("double"), QUANTILE_LEVELS, accuracy).alias("v")
    )
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    return values.select(F.explode(F.arrays_zip(levels.alias("q"), F.col("v").alias("value"))).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def approx_top_items(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n most acted-on items and their usable action counts.

    A grouped count combines map-side, so only one partial row per item and
    task is shuffled whatever the log size; the top n is then taken with a
    bounded top-k, not a sort of all items. The counts are exact, which is
    within any error bound an estimate would have to meet.
    """
    counts = usable_log(spark, folder).groupBy("item_key").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("item_key").asc()).limit(n)
    return top.select(
        # A window over the n rows kept by the limit.
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("item_key").asc())).cast("int").alias("rank"),
        "item_key",
        F.col("n").cast("double").alias("n_estimate"),
    )


def rating_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Which pairs' presence ratings rose on each arrival day, from what to what? Audits the day-by-day upserts."""
    return ratings.rating_changes(usable_log(spark, folder).withColumn("ingest_date", utc_date("ingest_ts")), "ingest_date")


def next_day_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a day's (user, item) pairs are active again on the next calendar day?

    The log's last day has no row, as its next day isn't known.
    """
    days = usable_log(spark, folder).select("user_key", "item_key", utc_date("action_ts").alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy("user_key", "item_key").orderBy("day"))
    returned = days.select("day", F.coalesce(next_day == F.date_add("day", 1), F.lit(False)).alias("returned"))
    daily = returned.groupBy("day").agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if("returned").alias("n_returned"))
    # One row a day is left, so one task can look for the last.
    last = F.max("day").over(Window.partitionBy())
    return daily.withColumn("last", last).where("day < last").select(
        "day", "n_pairs", "n_returned", (F.col("n_returned") / F.col("n_pairs")).alias("share")
    )


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above.

# Usable log rows, the action weights and the presence-weighted ratings.
USABLE_RATINGS_CTE = """
WITH usable AS (
    SELECT * FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
weights(action, w) AS (VALUES ('view', 1), ('deep_view', 2), ('comment', 3), ('collect', 4), ('share', 5)),
ratings AS (
    SELECT user_key, item_key, CAST(SUM(w) AS INTEGER) AS rating
    FROM (SELECT DISTINCT user_key, item_key, action FROM usable) JOIN weights USING (action)
    GROUP BY user_key, item_key
)
"""

ACTION_PRESENCE_SQL = USABLE_RATINGS_CTE + """
SELECT DISTINCT user_key, item_key, action, CAST(1 AS BIGINT) AS n FROM usable
"""

ACTION_COUNTS_SQL = USABLE_RATINGS_CTE + """
SELECT user_key, item_key, action, CAST(COUNT(*) AS BIGINT) AS n FROM usable GROUP BY user_key, item_key, action
"""

WEIGHTED_RATINGS_SQL = USABLE_RATINGS_CTE + """
SELECT user_key, item_key, rating FROM ratings
"""

WEIGHTED_RATINGS_TRUE_COUNTS_SQL = USABLE_RATINGS_CTE + """
SELECT user_key, item_key, CAST(SUM(w) AS BIGINT) AS rating
FROM usable JOIN weights USING (action) GROUP BY user_key, item_key
"""

USER_PROFILES_SQL = USABLE_RATINGS_CTE + """
, per_item AS (
    SELECT user_key, item_key,
           MAP_FROM_ENTRIES(LIST({'key': action, 'value': CAST(1 AS BIGINT)} ORDER BY action)) AS actions,
           CAST(SUM(w) AS INTEGER) AS rating
    FROM (SELECT DISTINCT user_key, item_key, action FROM usable) JOIN weights USING (action)
    GROUP BY user_key, item_key
)
SELECT user_key, MAP_FROM_ENTRIES(LIST({'key': item_key, 'value': {'actions': actions, 'rating': rating}})) AS items
FROM per_item GROUP BY user_key
"""

SEEN_ITEMS_SQL = USABLE_RATINGS_CTE + """
SELECT user_key, LIST(DISTINCT item_key ORDER BY item_key) AS items FROM usable GROUP BY user_key
"""

TARGET_USER_HISTORY_SQL = USABLE_RATINGS_CTE + """
SELECT user_key, item_key, rating FROM ratings
WHERE user_key IN (SELECT split_part(line, ',', 1) FROM target_lines)
"""

RATING_MATRIX_WIDE_SQL = USABLE_RATINGS_CTE + """
SELECT user_key AS "userID",
       CAST(COALESCE(MAX(rating) FILTER (WHERE item_key = '100003'), 0) AS INTEGER) AS "100003",
       CAST(COALESCE(MAX(rating) FILTER (WHERE item_key = '100010'), 0) AS INTEGER) AS "100010",
       CAST(COALESCE(MAX(rating) FILTER (WHERE item_key = '100017'), 0) AS INTEGER) AS "100017",
       CAST(COALESCE(MAX(rating) FILTER (WHERE item_key = '100024'), 0) AS INTEGER) AS "100024",
       CAST(COALESCE(MAX(rating) FILTER (WHERE item_key = '100031'), 0) AS INTEGER) AS "100031"
FROM ratings GROUP BY user_key
"""

RATING_SUMMARY_SQL = USABLE_RATINGS_CTE + """
SELECT CAST(COUNT(rating) AS BIGINT) AS n, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       CAST(AVG(rating) AS DOUBLE) AS mean_rating, CAST(FLOOR(AVG(rating)) AS BIGINT) AS mean_floor,
       CAST(STDDEV_POP(rating) AS DOUBLE) AS stddev_pop
FROM ratings
"""

RATING_MEDIAN_SQL = USABLE_RATINGS_CTE + """
SELECT CAST(MEDIAN(CAST(rating AS DOUBLE)) AS DOUBLE) AS median_rating FROM ratings
"""

RATINGS_PER_ENTITY_SQL = USABLE_RATINGS_CTE + """
, c AS (SELECT COUNT(*) AS n, COUNT(DISTINCT user_key) AS u, COUNT(DISTINCT item_key) AS i FROM ratings)
SELECT CAST(n AS BIGINT) AS n_ratings, CAST(u AS BIGINT) AS n_users, CAST(i AS BIGINT) AS n_items,
       CAST(n AS DOUBLE) / NULLIF(u, 0) AS ratings_per_user, CAST(n AS DOUBLE) / NULLIF(i, 0) AS ratings_per_item,
       CAST(FLOOR(CAST(n AS DOUBLE) / NULLIF(u, 0)) AS BIGINT) AS per_user_floor,
       CAST(FLOOR(CAST(n AS DOUBLE) / NULLIF(i, 0)) AS BIGINT) AS per_item_floor
FROM c
"""

RATING_DISTRIBUTION_SQL = USABLE_RATINGS_CTE + """
SELECT rating, CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM ratings GROUP BY rating
"""

USER_ACTIVITY_COUNTS_SQL = USABLE_RATINGS_CTE + """
SELECT user_key, CAST(COUNT(*) AS BIGINT) AS n_ratings FROM ratings GROUP BY user_key
"""

ITEM_ACTIVITY_COUNTS_SQL = USABLE_RATINGS_CTE + """
SELECT item_key, CAST(COUNT(*) AS BIGINT) AS n_ratings FROM ratings GROUP BY item_key
"""

USER_ACTIVITY_HISTOGRAM_SQL = USABLE_RATINGS_CTE + """
, counts AS (SELECT user_key, COUNT(*) AS x FROM ratings GROUP BY user_key),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS total FROM counts),
p AS (
    SELECT lo, hi, total,
           CASE WHEN hi = lo THEN lo - 0.5 ELSE CAST(lo AS DOUBLE) END AS lo_d,
           CASE WHEN hi = lo THEN hi + 0.5 ELSE CAST(hi AS DOUBLE) END AS hi_d
    FROM s
),
binned AS (
    SELECT CASE WHEN hi = lo THEN 100 ELSE LEAST((x - lo) * 200 // (hi - lo), 199) END AS bin, COUNT(*) AS n
    FROM counts, p GROUP BY 1
),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(200))
SELECT g.bin,
       lo_d + g.bin * ((hi_d - lo_d) / 200.0) AS bin_lo,
       lo_d + (g.bin + 1) * ((hi_d - lo_d) / 200.0) AS bin_hi,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS n,
       COALESCE(b.n, 0) / (total * ((hi_d - lo_d) / 200.0)) AS density
FROM grid g CROSS JOIN p LEFT JOIN binned b ON b.bin = g.bin
WHERE total > 0
"""

ACTION_DISTRIBUTION_SQL = USABLE_RATINGS_CTE + """
SELECT action, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM usable GROUP BY action
"""

RATING_CHANGES_BY_DAY_SQL = """
WITH weights(action, w) AS (VALUES ('view', 1), ('deep_view', 2), ('comment', 3), ('collect', 4), ('share', 5)),
known AS (
    SELECT user_key, item_key, action, MIN(CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)) AS ingest_date
    FROM news_actions WHERE item_key IS NOT NULL GROUP BY ALL
),
risen AS (
    SELECT ingest_date, user_key, item_key, SUM(w) AS gain FROM known JOIN weights USING (action) GROUP BY ALL
),
total AS (SELECT *, SUM(gain) OVER (PARTITION BY user_key, item_key ORDER BY ingest_date) AS rating FROM risen)
SELECT ingest_date, user_key, item_key, CAST(rating - gain AS INTEGER) AS old_rating, CAST(rating AS INTEGER) AS new_rating FROM total
"""

NEXT_DAY_RETURN_RATE_SQL = """
WITH active AS (
    SELECT DISTINCT user_key, item_key, CAST(action_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
)
SELECT a.day, COUNT(*) AS n_pairs, COUNT(b.day) AS n_returned, COUNT(b.day) / COUNT(*) AS share
FROM active a LEFT JOIN active b ON b.user_key = a.user_key AND b.item_key = a.item_key AND b.day = a.day + 1
WHERE a.day < (SELECT MAX(day) FROM active)
GROUP BY a.day
"""
