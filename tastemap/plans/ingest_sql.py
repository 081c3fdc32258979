"""DuckDB reference queries for the jobs in :mod:`.ingest`."""

from tastemap.plans import shared_sql as sql

READ_RATINGS = sql.query(
    sql.RATING_FILE,
    "SELECT user_id, item_id, rating, ts FROM rating_file WHERE reason IS NULL",
)

READ_ITEMS = sql.query(sql.TITLE_FILE, "SELECT item_id, title FROM titles")

READ_ITEM_FEATURES = sql.query(
    sql.FEATURE_FILE,
    """firsts AS (
        SELECT item_id, arg_min(features, line_no) AS features
        FROM feature_file WHERE reason IS NULL GROUP BY ALL)""",
    """SELECT item_id, feature_no::INT AS feature_no, weight,
        coalesce(max(feature_no) OVER (), 0)::INT AS width
    FROM firsts
    LEFT JOIN (SELECT item_id, unnest(features, recursive := true) FROM firsts) USING (item_id)""",
)

REJECTED_LINES = sql.query(
    sql.RATING_FILE,
    sql.TITLE_FILE,
    sql.FEATURE_FILE,
    """SELECT * FROM (
        SELECT 'rating_lines' AS source, line_no, reason FROM rating_file
        UNION ALL SELECT 'title_lines', line_no, reason FROM title_file
        UNION ALL SELECT 'feature_lines', line_no, reason FROM feature_file)
    WHERE reason IS NOT NULL""",
)

MERGE_ITEM_TITLES = sql.query(
    sql.TITLE_FILE,
    """SELECT item_id, coalesce(t.title, s.title) AS title,
        CASE WHEN s.item_id IS NULL THEN 'inserted'
            WHEN t.item_id IS NOT NULL AND t.title IS DISTINCT FROM s.title THEN 'updated'
            ELSE 'kept' END AS change
    FROM item_titles s FULL JOIN titles t USING (item_id)""",
)

CATALOG_GAPS = sql.query(
    sql.CURRENT_RATINGS,
    sql.VALID_ITEMS,
    r"""coverage AS (
        SELECT item_id, (SELECT count(*) FROM rated r WHERE r.item_id = i.item_id) AS n_raters,
            item_id IN (SELECT item_id FROM item_titles WHERE regexp_matches(title, '[^ \t\r\n]'))
                AS has_title,
            item_id IN (SELECT id FROM valid) AS has_features
        FROM (SELECT item_id FROM ratings UNION SELECT item_id FROM item_titles
              UNION SELECT item_id FROM item_features) i)""",
    "SELECT * FROM coverage WHERE n_raters = 0 OR NOT has_title OR NOT has_features",
)
