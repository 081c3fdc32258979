"""DuckDB reference queries for the :mod:`.user_segments` jobs without random initialisation."""

from tastemap.plans import shared_sql as sql

_SEGMENTS = (sql.CURRENT_RATINGS, sql.segments())

ASSIGN_USER_CLUSTERS = sql.query(*_SEGMENTS, "SELECT * FROM segments")

USER_CLUSTER_COST = sql.query(
    *_SEGMENTS,
    f"""SELECT {sql.split("user_id")} AS split, count(*) AS n_users, sum(sq_distance) AS cost,
        avg(sq_distance) AS mean_cost
    FROM segments GROUP BY ALL""",
)

CENTROID_RATINGS = sql.query(
    *_SEGMENTS,
    """SELECT request_id, user_id, item_id, cluster_id,
        CASE WHEN cluster_id IS NOT NULL THEN coalesce(coord, 0) END AS predicted
    FROM rec_requests
    LEFT JOIN segments USING (user_id) LEFT JOIN user_centers USING (cluster_id, item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL""",
)

SEGMENT_ITEM_RATINGS = sql.query(
    *_SEGMENTS,
    """SELECT cluster_id, item_id, n_members, count(*) AS n_raters,
        sum(rating) / n_members AS centroid_rating, avg(rating) AS rater_mean
    FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n_members FROM segments)
    JOIN rated USING (user_id) GROUP BY cluster_id, item_id, n_members""",
)

SEGMENT_RECOMMEND = sql.query(
    *_SEGMENTS,
    """SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY coord DESC, item_id) AS rank,
        item_id, title, coord AS predicted
    FROM segments JOIN user_centers USING (cluster_id) ANTI JOIN rated USING (user_id, item_id)
    LEFT JOIN item_titles USING (item_id)
    WHERE coord > 0 QUALIFY rank <= 8""",
)

KNN_WITHIN_SEGMENT = sql.query(
    *_SEGMENTS,
    sql.REQUESTER_RATINGS,
    """own_lists AS (
        SELECT a.user_id, b.user_id AS neighbor_id,
            row_number() OVER (PARTITION BY a.user_id
                ORDER BY (sum((a.rating - b.rating) ** 2) + 5) / count(*), b.user_id) AS rank
        FROM (FROM own JOIN segments USING (user_id)) a
        JOIN (FROM rated JOIN segments USING (user_id)) b USING (cluster_id, item_id)
        WHERE a.user_id <> b.user_id GROUP BY a.user_id, b.user_id QUALIFY rank <= 91)""",
    sql.scores(),
    sql.top_scored_items(unseen=True),
    """SELECT user_id, rank, item_id, cluster_id, support, score
    FROM best JOIN segments USING (user_id)""",
)

SEGMENT_CLUSTER_AFFINITY = sql.query(
    *_SEGMENTS,
    sql.ITEM_CLUSTERS,
    """SELECT s.cluster_id AS user_cluster_id, c.cluster_id AS item_cluster_id,
        count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
        count(*) FILTER (rating = 5) AS n_liked
    FROM rated JOIN segments s USING (user_id) JOIN clusters c ON id = item_id GROUP BY ALL""",
)

SEGMENT_MOVES = sql.query(
    *_SEGMENTS,
    sql.RATINGS_WITH_FEED,
    sql.segments("later", "fed"),
    """SELECT segments.cluster_id AS old_cluster_id, later.cluster_id AS new_cluster_id,
        count(*) AS n_users
    FROM later LEFT JOIN segments USING (user_id) GROUP BY ALL""",
)

REFINE_USER_CLUSTERS = sql.query(
    sql.CURRENT_RATINGS,
    sql.trained_centers(sql.user_vectors(), sql.INITIAL_USER_CENTERS),
    sql.nearest_centers("placed", sql.user_vectors(), "trained"),
    "SELECT id AS user_id, cluster_id, sq_distance FROM placed",
)
