"""The preprocessing job: from the raw log to id-encoded ratings and their files.

Ids come from the user dictionary (candidate list) and the item dictionary
(catalog). A log row is used when it names an item and a tracked action and
both keys are dictionary keys; every other row goes to a quarantine table
with the first reason it fails, and nothing is fatal.

The ratings path aggregates before it joins: the log is first folded to one
action mask per (user_key, item_key), and only those pairs meet the
dictionaries. A hot account therefore reaches the dictionary join as one
row per item it touched, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.actions import is_tracked_action, rating_from_mask
from recspark.operators import profile, ratings
from recspark.plans.lists import ITEM_DICTIONARY_SQL, USER_DICTIONARY_SQL, item_dictionary, user_dictionary
from recspark.plans.news import rating_matrix_wide, usable_log
from recspark.session import work_dir
from recspark.sinks import files
from recspark.sources import tables
from recspark.sources.tables import ACTION_COLUMNS


# Up to so many unknown keys (about 150 MB of each executor) are sent to the log's rows.
BROADCAST_KEYS = 1_000_000


def _unknown_keys(used: DataFrame, dictionary: DataFrame, key: str, out: str) -> DataFrame:
    """The log's distinct keys that a dictionary lacks, written once, with a flag to join them by."""
    missing = used.select(key).distinct().join(dictionary.select(key), key, "left_anti")
    written = used.sparkSession.read.parquet(files.write_table(missing, f"{out}/unknown_{key}"))
    flagged = written.withColumn(f"_unknown_{key}", F.lit(True))
    return F.broadcast(flagged) if written.count() <= BROADCAST_KEYS else flagged


def rejection_reason(log_rows: DataFrame, users: DataFrame, items: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The log with a ``reason`` column: the first failed check, or null for a used row.

    Key checks join the log to the distinct log keys missing from each
    dictionary. Those sets are small next to the log, so they are counted
    first and sent to where its rows are read: neither the log nor a hot
    account is shuffled. Only very many unknown keys need a shuffle join,
    with skew splitting. ``keys`` may give the usable rows' user and item
    keys, if they were folded before, to save reading the log.
    """
    usable = log_rows.where(F.col("item_key").isNotNull() & is_tracked_action("action")) if keys is None else keys
    out = work_dir(log_rows.sparkSession, "unknown_keys")
    flagged = log_rows.join(_unknown_keys(usable, users, "user_key", out), "user_key", "left")
    flagged = flagged.join(_unknown_keys(usable, items, "item_key", out), "item_key", "left")
    reason = (
        F.when(F.col("item_key").isNull(), "null_item")
        .when(F.col("action").isNull(), "null_action")
        .when(~is_tracked_action("action"), "unknown_action")
        .when(F.col("user_key").isNull() | F.col("_unknown_user_key").isNotNull(), "unknown_user")
        .when(F.col("_unknown_item_key").isNotNull(), "unknown_item")
    )
    return flagged.select(*ACTION_COLUMNS, reason.alias("reason"))


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row the ratings job rejects, repeats included, with its first reason."""
    checked = rejection_reason(tables.news_actions(spark, folder), user_dictionary(spark, folder), item_dictionary(spark, folder))
    return checked.where(F.col("reason").isNotNull())


Dictionaries = tuple[DataFrame, DataFrame]


def _dictionaries(spark: SparkSession, folder: str, dicts: Dictionaries | None) -> Dictionaries:
    return dicts if dicts is not None else (user_dictionary(spark, folder), item_dictionary(spark, folder))


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected log rows per reason, the quarantine report of the ratings job."""
    return quarantined_rows(spark, folder).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def _encoded(folded: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Rows folded by raw keys, with ids in place of the keys."""
    users, items = dicts
    rest = [c for c in folded.columns if c not in ("user_key", "item_key")]
    return folded.join(users, "user_key").join(items, "item_key").select("user_id", "item_id", *rest)


def encoded_masks(spark: SparkSession, folder: str, dicts: Dictionaries | None = None) -> DataFrame:
    """(user_id, item_id, mask) for every used pair: tracked actions present, as bits."""
    return _encoded(ratings.action_masks(usable_log(spark, folder)), _dictionaries(spark, folder, dicts))


def encoded_counts(spark: SparkSession, folder: str, dicts: Dictionaries | None = None) -> DataFrame:
    """(user_id, item_id, action, n) true counts for every used row."""
    return _encoded(ratings.action_counts(usable_log(spark, folder)), _dictionaries(spark, folder, dicts))


def encoded_ratings(spark: SparkSession, folder: str, dicts: Dictionaries | None = None) -> DataFrame:
    """Presence-weighted ratings with dictionary ids: (user_id int, item_id int, rating int)."""
    return encoded_masks(spark, folder, dicts).select("user_id", "item_id", rating_from_mask("mask").alias("rating"))


def encoded_ratings_true_counts(spark: SparkSession, folder: str, dicts: Dictionaries | None = None) -> DataFrame:
    """Ratings where every used row adds its action's weight."""
    rated = ratings.rating_from_counts(encoded_counts(spark, folder, dicts), "user_id", "item_id")
    return rated.select("user_id", "item_id", F.col("rating").cast("int").alias("rating"))


def action_count_lines(spark: SparkSession, folder: str, dicts: Dictionaries | None = None) -> DataFrame:
    """'user_id|item_id|action:1|...' per used pair, actions in name order (presence counts)."""
    masks = encoded_masks(spark, folder, dicts)
    return masks.select("user_id", "item_id", files.action_count_line("user_id", "item_id", files.presence_entries("mask")).alias("line"))


def true_count_lines(spark: SparkSession, folder: str, dicts: Dictionaries | None = None) -> DataFrame:
    """'user_id|item_id|action:n|...' per used pair with true counts, actions in name order."""
    counts = encoded_counts(spark, folder, dicts)
    entries = F.array_sort(F.collect_list(F.struct("action", "n")))
    grouped = counts.groupBy("user_id", "item_id").agg(entries.alias("entries"))
    return grouped.select("user_id", "item_id", files.action_count_line("user_id", "item_id", F.col("entries")).alias("line"))


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'user_id,item_id,rating' per used pair."""
    rated = encoded_ratings(spark, folder)
    return rated.select("user_id", "item_id", files.rating_line("user_id", "item_id", "rating").alias("line"))


def _write_dictionaries(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    users_path = files.write_table(user_dictionary(spark, folder), f"{out}/user_dictionary")
    items_path = files.write_table(item_dictionary(spark, folder), f"{out}/item_dictionary")
    return spark.read.parquet(users_path), spark.read.parquet(items_path)


def _write_quarantine(
    spark: SparkSession, folder: str, users: DataFrame, items: DataFrame, out: str, keys: DataFrame | None = None
) -> DataFrame:
    checked = rejection_reason(tables.news_actions(spark, folder), users, items, keys)
    path = files.write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    rejected = spark.read.parquet(path)
    files.report(rejected.groupBy("reason").count(), "quarantine rows per reason")
    return rejected


def build_dictionary_job(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Write one dictionary as a table and report its line and distinct key counts."""
    out = work_dir(spark, f"{side}_dictionary")
    if side == "user":
        source, dictionary = tables.candidate_lines(spark, folder), user_dictionary(spark, folder)
    else:
        source, dictionary = tables.news_catalog(spark, folder), item_dictionary(spark, folder)
    path = files.write_table(dictionary, f"{out}/dictionary")
    written = spark.read.parquet(path)
    lines = source.agg(F.count(F.lit(1)).alias("n_lines"))
    files.report(lines.select("n_lines", F.lit(written.count()).alias("n_keys")), f"{side} dictionary size")
    return written


def build_user_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The user dictionary, written as a table kept with the model."""
    return build_dictionary_job(spark, folder, "user")


def build_item_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The item dictionary, written as a table kept with the model."""
    return build_dictionary_job(spark, folder, "item")


def build_ratings_job(
    spark: SparkSession, folder: str, true_counts: bool = False, out: str | None = None, with_files: bool = True
) -> DataFrame:
    """Dictionaries, quarantine, count lines, rating lines and the ratings table.

    Returns the ratings read back from the written table, so later stages
    start from the files rather than recomputing the log. Without
    ``with_files`` only the dictionaries and the ratings table are written,
    which is all a model fit needs.

    The log is read twice: to fold it by raw keys, and for the quarantine.
    """
    out = out or work_dir(spark, "build_ratings")
    users, items = _write_dictionaries(spark, folder, out)
    fold = ratings.action_counts if true_counts else ratings.action_masks
    folded = fold(usable_log(spark, folder))
    if with_files:
        folded = spark.read.parquet(files.write_table(folded, f"{out}/actions_by_key"))
        _write_quarantine(spark, folder, users, items, out, folded)
    encoded = _encoded(folded, (users, items))
    if true_counts:
        counts = spark.read.parquet(files.write_table(encoded, f"{out}/action_counts"))
        entries = F.array_sort(F.collect_list(F.struct("action", "n")))
        grouped = counts.groupBy("user_id", "item_id").agg(entries.alias("entries"))
        counts_lines = grouped.select(files.action_count_line("user_id", "item_id", F.col("entries")).alias("line"))
        rated = ratings.rating_from_counts(counts, "user_id", "item_id").select(
            "user_id", "item_id", F.col("rating").cast("int").alias("rating")
        )
    else:
        # The pair masks are written once; the count lines and the ratings both derive from them.
        masks = spark.read.parquet(files.write_table(encoded, f"{out}/action_masks"))
        counts_lines = masks.select(
            files.action_count_line("user_id", "item_id", files.presence_entries("mask")).alias("line")
        )
        rated = masks.select("user_id", "item_id", rating_from_mask("mask").alias("rating"))
    table = spark.read.parquet(files.write_table(rated, f"{out}/ratings"))
    if with_files:
        files.write_lines(counts_lines, f"{out}/user_item_count", files.CRLF)
        files.write_lines(
            table.select(files.rating_line("user_id", "item_id", "rating").alias("line")), f"{out}/user_item_score",
            files.CRLF,
        )
    return table


def build_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The preprocessing job with presence counts: ratings run from 1 to 15."""
    return build_ratings_job(spark, folder, true_counts=False)


def build_ratings_true_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The preprocessing job with true action counts: every used row adds its weight."""
    return build_ratings_job(spark, folder, true_counts=True)


def quarantine_action_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table, report rows per reason, and return it."""
    out = work_dir(spark, "quarantine")
    return _write_quarantine(spark, folder, user_dictionary(spark, folder), item_dictionary(spark, folder), out)


def write_action_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the count lines as CRLF text and return (user_id, item_id, line)."""
    out = work_dir(spark, "action_count_lines")
    path = files.write_table(action_count_lines(spark, folder), f"{out}/table")
    written = spark.read.parquet(path)
    files.write_lines(written, f"{out}/user_item_count", files.CRLF)
    return written


def write_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rating lines as CRLF text without header and return (user_id, item_id, line)."""
    out = work_dir(spark, "rating_lines")
    path = files.write_table(rating_lines(spark, folder), f"{out}/table")
    written = spark.read.parquet(path)
    files.write_lines(written, f"{out}/user_item_score", files.CRLF)
    return written


def profile_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the built ratings; also writes the value distribution and the
    200-bin histogram of ratings per user."""
    out = work_dir(spark, "profile_ratings")
    rated = spark.read.parquet(files.write_table(encoded_ratings(spark, folder), f"{out}/ratings"))
    files.write_table(profile.rating_distribution(rated), f"{out}/rating_distribution")
    per_user = profile.activity_counts(rated, by="user_id", of="item_id")
    files.write_table(profile.activity_histogram(per_user, bins=200), f"{out}/user_activity_histogram")
    return profile.full_profile(rated, user="user_id", item="item_id", rating_type="int")


def rating_matrix_file(spark: SparkSession, folder: str) -> DataFrame:
    """The wide matrix of listed popular items, also written as CSV with a header."""
    out = work_dir(spark, "rating_matrix")
    wide = spark.read.parquet(files.write_table(rating_matrix_wide(spark, folder), f"{out}/table"))
    files.write_csv(wide, f"{out}/csv")
    return wide


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above.

# Usable log rows, the weights, and the user and item dictionaries.
ENCODED_CTE = f"""
WITH usable AS (
    SELECT * FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
weights(action, w) AS (VALUES ('view', 1), ('deep_view', 2), ('comment', 3), ('collect', 4), ('share', 5)),
users AS ({USER_DICTIONARY_SQL}),
items AS ({ITEM_DICTIONARY_SQL}),
used AS (SELECT u.user_id, i.item_id, a.* FROM usable a JOIN users u USING (user_key) JOIN items i USING (item_key)),
encoded AS (
    SELECT user_id, item_id, CAST(SUM(w) AS INTEGER) AS rating
    FROM (SELECT DISTINCT user_id, item_id, action FROM used) JOIN weights USING (action)
    GROUP BY user_id, item_id
)
"""

BUILD_USER_DICTIONARY_SQL = USER_DICTIONARY_SQL
BUILD_ITEM_DICTIONARY_SQL = ITEM_DICTIONARY_SQL

BUILD_RATINGS_SQL = ENCODED_CTE + """
SELECT user_id, item_id, rating FROM encoded
"""

BUILD_RATINGS_TRUE_COUNTS_SQL = ENCODED_CTE + """
SELECT user_id, item_id, CAST(SUM(w) AS INTEGER) AS rating FROM used JOIN weights USING (action) GROUP BY user_id, item_id
"""

QUARANTINE_ACTION_ROWS_SQL = f"""
WITH users AS ({USER_DICTIONARY_SQL})
SELECT user_key, item_key, action_ts, action, ingest_ts, client_info,
       CASE WHEN item_key IS NULL THEN 'null_item'
            WHEN action IS NULL THEN 'null_action'
            WHEN action NOT IN ('view', 'deep_view', 'comment', 'collect', 'share') THEN 'unknown_action'
            WHEN user_key NOT IN (SELECT user_key FROM users) THEN 'unknown_user'
            WHEN item_key NOT IN (SELECT item_key FROM news_catalog) THEN 'unknown_item'
       END AS reason
FROM news_actions
WHERE reason IS NOT NULL
"""

ACTION_COUNT_LINES_SQL = ENCODED_CTE + """
SELECT user_id, item_id,
       CAST(user_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) || '|' || string_agg(action || ':1', '|' ORDER BY action) AS line
FROM (SELECT DISTINCT user_id, item_id, action FROM used)
GROUP BY user_id, item_id
"""

RATING_LINES_SQL = ENCODED_CTE + """
SELECT user_id, item_id, CAST(user_id AS VARCHAR) || ',' || CAST(item_id AS VARCHAR) || ',' || CAST(rating AS VARCHAR) AS line
FROM encoded
"""

PROFILE_RATINGS_SQL = ENCODED_CTE + """
SELECT CAST(COUNT(rating) AS BIGINT) AS n, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       AVG(rating) AS mean_rating, CAST(FLOOR(AVG(rating)) AS BIGINT) AS mean_floor,
       CAST(MEDIAN(CAST(rating AS DOUBLE)) AS DOUBLE) AS median_rating, STDDEV_POP(rating) AS stddev_pop,
       CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0) AS ratings_per_user,
       CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT item_id), 0) AS ratings_per_item,
       CAST(FLOOR(CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0)) AS BIGINT) AS per_user_floor,
       CAST(FLOOR(CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT item_id), 0)) AS BIGINT) AS per_item_floor
FROM encoded
"""

QUARANTINE_REASON_COUNTS_SQL = "WITH q AS (" + QUARANTINE_ACTION_ROWS_SQL + """)
SELECT reason, CAST(COUNT(*) AS BIGINT) AS n_rows FROM q GROUP BY reason
"""
