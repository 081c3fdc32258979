"""DuckDB reference queries for the final output of :mod:`.streams` jobs, regardless of batching."""

from tastemap.plans import shared_sql as sql

STREAM_LOAD_RATINGS = sql.query(
    sql.RATING_FILE,
    """SELECT user_id, item_id, rating, ts, (ts % 10 + 10) % 10 AS bucket
    FROM rating_file WHERE reason IS NULL AND rating > 0""",
)

STREAM_LATEST_RATINGS = sql.query(
    sql.EVENTS,
    """SELECT user_id, item_id, rating, ts,
        count(*) OVER (PARTITION BY user_id, item_id) AS n_events
    FROM events QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1""",
)

STREAM_DAILY_PROFILE = sql.query(
    sql.EVENTS,
    """SELECT floor(ts / 86400)::BIGINT AS epoch_day, count(*) AS n_events,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        avg(rating) AS mean_rating,
        count(*) FILTER (floor(epoch(received_at)) - ts > 3600) AS n_late
    FROM events WHERE ts IS NOT NULL GROUP BY ALL""",
)

STREAM_ASSIGN_NEW_ITEMS = sql.query(
    sql.ITEM_VECTORS,
    sql.FEATURE_FILE,
    """arriving AS (
        SELECT line_no AS id, feature_no AS dim, if(std > 0, weight / std, 0) AS value
        FROM (FROM feature_file WHERE reason IS NULL)
        LEFT JOIN (SELECT line_no, unnest(features, recursive := true) FROM feature_file)
            USING (line_no)
        LEFT JOIN stats USING (feature_no))""",
    sql.nearest_centers("placed", "arriving", "item_start"),
    """SELECT line_no, item_id, cluster_id, sq_distance
    FROM placed JOIN feature_file ON id = line_no""",
)

STREAM_USER_CLUSTERS = sql.query(
    sql.EVENTS,
    sql.RATINGS_WITH_FEED,
    sql.segments(rated="fed"),
    """SELECT user_id, count(*) AS n_items, cluster_id, sq_distance
    FROM segments JOIN fed USING (user_id) SEMI JOIN events USING (user_id) GROUP BY ALL""",
)

STREAM_NEAREST_NEIGHBORS = sql.query(
    sql.RATINGS_WITH_FEED,
    "own AS (FROM fed SEMI JOIN test_users USING (user_id))",
    sql.neighbor_lists(rated="fed"),
    "SELECT user_id, rank, neighbor_id, n_common, distance FROM own_lists",
)

STREAM_SERVE_RECOMMENDATIONS = sql.query(
    sql.CURRENT_RATINGS,
    sql.REQUESTER_RATINGS,
    sql.neighbor_lists(),
    sql.scores(),
    sql.top_scored_items(unseen=True),
    """SELECT request_id, rank, user_id, best.item_id, score
    FROM rec_requests JOIN best USING (user_id) WHERE rec_requests.item_id IS NULL""",
)

STREAM_PREDICTION_ERROR = sql.query(
    sql.CURRENT_RATINGS,
    sql.EVENTS,
    sql.segments(),
    """SELECT received_at::DATE AS received_day, count(*) AS n_events,
        count(cluster_id) AS n_scored,
        sqrt(avg((coalesce(coord, 0) - rating) ** 2) FILTER (cluster_id IS NOT NULL)) AS rmse
    FROM events LEFT JOIN segments USING (user_id)
    LEFT JOIN user_centers USING (cluster_id, item_id)
    GROUP BY ALL""",
)

STREAM_SEGMENT_DRIFT = sql.query(
    sql.EVENTS,
    f"""states AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id
        FROM (SELECT DISTINCT user_id, received_at::DATE AS received_day FROM events),
            unnest([true, false]) sides(is_fed)),
    known AS (
        SELECT id, item_id, rating
        FROM states JOIN (FROM ratings UNION ALL BY NAME FROM events) USING (user_id)
        WHERE {sql.IS_VALID_RATING} AND (received_at IS NULL OR is_fed AND received_at::DATE <= received_day)
        QUALIFY row_number() OVER (
            PARTITION BY id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
    vectors AS (
        SELECT id, item_id AS dim, coalesce(rating, 0) AS value
        FROM states LEFT JOIN known USING (id))""",
    sql.nearest_centers("placed", "vectors", sql.INITIAL_USER_CENTERS),
    """SELECT received_day, count(DISTINCT user_id) AS n_users,
        sum(sq_distance) FILTER (is_fed) AS cost, cost / n_users AS mean_cost,
        sum(sq_distance) FILTER (NOT is_fed) AS base_cost, cost / nullif(base_cost, 0) AS drift
    FROM states JOIN placed USING (id) GROUP BY received_day""",
)
