"""DuckDB reference queries for the exact jobs in :mod:`.neighbors`."""

from tastemap.plans import shared_sql as sql

_PADDED_SCORE_CTES = (
    sql.CURRENT_RATINGS,
    sql.REQUESTER_RATINGS,
    sql.neighbor_lists(pad=True),
    sql.scores(),
)
_UNSEEN_ITEM_CTES = (
    sql.CURRENT_RATINGS,
    sql.REQUESTER_RATINGS,
    sql.neighbor_lists(),
    sql.scores(),
    sql.top_scored_items(True),
)
_PAIRS = """pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_id, item_id, a.rating, b.rating AS neighbor_rating
    FROM own a JOIN rated b USING (item_id) WHERE a.user_id <> b.user_id)"""

CO_RATINGS = sql.query(
    sql.CURRENT_RATINGS, sql.TEST_USER_RATINGS, _PAIRS, "SELECT * FROM pairs"
)

USER_DISTANCES = sql.query(
    sql.CURRENT_RATINGS,
    sql.TEST_USER_RATINGS,
    _PAIRS,
    """SELECT user_id, neighbor_id, count(*) AS n_common,
        avg((rating - neighbor_rating) ** 2) AS mse, mse + 5 / n_common AS distance
    FROM pairs GROUP BY user_id, neighbor_id""",
)

NEAREST_NEIGHBORS = sql.query(
    *_PADDED_SCORE_CTES,
    "SELECT user_id, rank, neighbor_id, n_common, mse, distance FROM own_lists",
)

PAD_NEIGHBORS = sql.query(
    *_PADDED_SCORE_CTES,
    "SELECT user_id, rank, neighbor_id FROM own_lists WHERE n_common = 0",
)

NEIGHBOR_GRAPH = sql.query(
    sql.CURRENT_RATINGS,
    sql.neighbor_lists(own="rated"),
    """SELECT a.user_id, a.rank, a.neighbor_id, a.n_common, a.distance,
        b.user_id IS NOT NULL AS is_mutual
    FROM rated_lists a
    LEFT JOIN rated_lists b ON a.user_id = b.neighbor_id AND a.neighbor_id = b.user_id""",
)

DISTANCE_BY_K = sql.query(
    *_PADDED_SCORE_CTES,
    """SELECT user_id, rank AS k,
        sum(distance) OVER (PARTITION BY user_id ORDER BY rank) AS total_distance,
        total_distance / rank AS mean_distance, rank = 2 AS is_best
    FROM own_lists QUALIFY rank BETWEEN 2 AND 5""",
)

NEIGHBOR_RATINGS = sql.query(
    sql.CURRENT_RATINGS,
    sql.TEST_USER_RATINGS,
    sql.neighbor_lists(pad=True),
    """SELECT l.user_id, rank, neighbor_id, item_id, rating AS neighbor_rating
    FROM own_lists l JOIN rated r ON r.user_id = l.neighbor_id""",
)

ITEM_SCORES = sql.query(
    *_PADDED_SCORE_CTES,
    "SELECT user_id, item_id, support, mean_rating, score FROM scores",
)

TOP_ITEMS = sql.query(
    *_PADDED_SCORE_CTES,
    sql.top_scored_items(unseen=False),
    "SELECT user_id, rank, item_id, support, mean_rating, score FROM best",
)

KNN_RECOMMEND_UNSEEN = sql.query(
    *_UNSEEN_ITEM_CTES,
    """SELECT user_id, rank, item_id, title, support, score
    FROM best LEFT JOIN item_titles USING (item_id)""",
)

KNN_PREDICT_RATINGS = sql.query(
    *_PADDED_SCORE_CTES,
    """SELECT request_id, user_id, item_id, coalesce(support, 0) AS support, score AS predicted
    FROM rec_requests LEFT JOIN scores USING (user_id, item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL""",
)

EXPLAIN_RECOMMENDATIONS = sql.query(
    *_UNSEEN_ITEM_CTES,
    """SELECT b.user_id, b.item_id, neighbor_id, b.rank AS item_rank, l.rank AS neighbor_rank,
        distance, rating AS neighbor_rating
    FROM best b JOIN own_lists l USING (user_id)
    JOIN rated r ON r.user_id = l.neighbor_id AND r.item_id = b.item_id""",
)

RECOMMENDATION_EXPOSURE = sql.query(
    *_UNSEEN_ITEM_CTES,
    """SELECT item_id, n_raters, count(rank) AS n_lists, avg(rank) AS mean_rank
    FROM (SELECT item_id, count(*) AS n_raters FROM rated GROUP BY ALL)
    LEFT JOIN best USING (item_id) GROUP BY ALL""",
)

REFRESH_NEIGHBORS = sql.query(
    sql.CURRENT_RATINGS,
    sql.REQUESTER_RATINGS,
    sql.neighbor_lists(),
    sql.RATINGS_WITH_FEED,
    "later AS (FROM fed SEMI JOIN rec_requests USING (user_id))",
    sql.neighbor_lists(own="later", rated="fed"),
    """SELECT user_id, neighbor_id, a.rank AS old_rank, b.rank AS new_rank,
        b.distance AS new_distance
    FROM own_lists a FULL JOIN later_lists b USING (user_id, neighbor_id)""",
)
