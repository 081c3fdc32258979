"""DuckDB reference queries for the exact jobs in :mod:`.rating_log`."""

from tastemap.plans import shared_sql as sql

POSITIVE_RATINGS = (
    f"SELECT user_id, item_id, rating, ts FROM ratings WHERE {sql.IS_VALID_RATING}"
)

LATEST_RATINGS = sql.query(sql.CURRENT_RATINGS, "SELECT * FROM rated")

RATING_ROW_AUDIT = sql.query(
    """copies AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, ts) AS copy_no
        FROM ratings)""",
    """statuses AS (
        SELECT user_id, CASE WHEN NOT coalesce(isfinite(rating), false) THEN 'not_a_number'
            WHEN rating <= 0 THEN 'not_positive'
            WHEN copy_no > 1 THEN 'repeat'
            WHEN rank() OVER (PARTITION BY user_id, item_id, isfinite(rating) AND rating > 0
                ORDER BY ts DESC NULLS LAST, rating DESC) > 1 THEN 'superseded'
            ELSE 'current' END AS status
        FROM copies)""",
    """SELECT status, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM unnest(['not_a_number', 'not_positive', 'repeat', 'superseded', 'current']) s(status)
    LEFT JOIN statuses USING (status) GROUP BY status""",
)

MERGE_RATING_FEED = sql.query(
    sql.CURRENT_RATINGS,
    sql.RATINGS_WITH_FEED,
    """SELECT f.*, CASE WHEN r.rating IS NULL THEN 'inserted'
        WHEN r.rating <> f.rating OR r.ts IS DISTINCT FROM f.ts THEN 'updated'
        ELSE 'kept' END AS change
    FROM fed f LEFT JOIN rated r USING (user_id, item_id)""",
)

RATINGS_PROFILE = sql.query(
    sql.CURRENT_RATINGS,
    """SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        max(user_id) AS matrix_rows, max(item_id) AS matrix_cols,
        n_ratings / nullif(n_users * n_items, 0) AS density
    FROM rated""",
)

INDEX_IDS = sql.query(
    sql.CURRENT_RATINGS,
    """SELECT user_id, item_id, user_id - 1 AS user_idx, item_id - 1 AS item_idx, rating
    FROM rated WHERE user_id >= 1 AND item_id >= 1""",
)

TIMESTAMP_BUCKET = (
    "SELECT (ts % 10 + 10) % 10 AS bucket, user_id, item_id, rating, ts FROM ratings"
)

USER_HISTORIES = sql.query(
    sql.CURRENT_RATINGS,
    """SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
        list(rating ORDER BY item_id) AS item_ratings
    FROM rated GROUP BY user_id""",
)

USER_VECTORS = sql.query(
    sql.CURRENT_RATINGS,
    """SELECT user_id, max(max(item_id)) OVER () AS width,
        list(item_id - 1 ORDER BY item_id) AS indices, list(rating ORDER BY item_id) AS weights,
        sum(rating * rating) AS sq_norm
    FROM rated WHERE item_id >= 1 GROUP BY user_id""",
)

SAMPLE_ROWS = sql.query(
    sql.CURRENT_RATINGS,
    """SELECT 'first_rating' AS kind, user_id, item_id, rating
    FROM rated QUALIFY row_number() OVER (ORDER BY user_id, item_id) = 1
    UNION ALL
    SELECT 'fifth_user', user_id, item_id, rating
    FROM rated QUALIFY dense_rank() OVER (ORDER BY user_id) = 5""",
)
