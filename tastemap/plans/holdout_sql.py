"""DuckDB reference queries for the exact jobs in :mod:`.holdout`."""

from tastemap.plans import shared_sql as sql


def _error_summary_sql(
    min_k: int, max_k: int, mask: str = "zero", penalty: int = 5
) -> str:
    summary = f"""SELECT '{mask}' AS mask, {penalty}::BIGINT AS penalty, k,
        count(actual) AS n_hidden, count(predicted) AS n_predicted,
        avg((predicted - actual) ** 2) AS mse, avg((carried - actual) ** 2) AS carry_mse
    FROM range({min_k}, {max_k} + 1) grid(k) LEFT JOIN guesses USING (k) GROUP BY k"""
    prediction_ctes = sql.holdout_predictions(min_k, max_k, mask=mask, penalty=penalty)
    return f"({sql.query(prediction_ctes, summary)})"


HIDE_RATINGS = sql.query(
    sql.CURRENT_RATINGS,
    sql.hidden_ratings(users="rated"),
    """SELECT user_id, item_id, actual IS NOT NULL AS is_hidden,
        if(is_hidden, 0, rating) AS rating, actual
    FROM rated LEFT JOIN hidden USING (user_id, item_id)""",
)

HOLDOUT_PREDICTIONS = sql.query(
    sql.CURRENT_RATINGS,
    sql.holdout_predictions(91, 91),
    "SELECT user_id, item_id, actual, support, predicted FROM guesses",
)

CARRY_PREDICTIONS = sql.query(
    sql.CURRENT_RATINGS,
    sql.holdout_predictions(85, 95),
    """SELECT user_id, k, item_id, actual, carried AS predicted, support = 0 AS is_carried
    FROM guesses""",
)

HOLDOUT_ERROR = sql.query(
    sql.CURRENT_RATINGS,
    f"""SELECT k, n_hidden, n_predicted, mse, sqrt(mse) AS rmse,
        {sql.is_best("mse", "k")} AS is_best
    FROM {_error_summary_sql(85, 95)}""",
)

HOLDOUT_ERROR_BY_USER = sql.query(
    sql.CURRENT_RATINGS,
    sql.holdout_predictions(85, 95),
    """errors AS (
        SELECT user_id, k, count(predicted) AS n_predicted, avg((predicted - actual) ** 2) AS mse,
            mse <= min(mse) OVER (PARTITION BY user_id) + 1e-9 AS is_lowest
        FROM guesses GROUP BY user_id, k)""",
    """SELECT user_id, k, n_predicted, mse,
        coalesce(k = min(k) FILTER (is_lowest) OVER (PARTITION BY user_id), false) AS is_best
    FROM errors""",
)

HOLDOUT_MASK_COMPARISON = sql.query(
    sql.CURRENT_RATINGS,
    f"""SELECT mask, k, n_hidden, n_predicted, mse AS skip_mse, carry_mse
    FROM ({_error_summary_sql(85, 95, "zero")} UNION ALL {_error_summary_sql(85, 95, "drop")})""",
)

HOLDOUT_PENALTY_SWEEP = sql.query(
    sql.CURRENT_RATINGS,
    f"""SELECT penalty, n_hidden, n_predicted, mse, {sql.is_best("mse", "penalty")} AS is_best
    FROM ({" UNION ALL ".join(_error_summary_sql(91, 91, penalty=penalty) for penalty in (0, 1, 5, 10, 25))})""",
)

HOLDOUT_HIT_RATE = sql.query(
    sql.CURRENT_RATINGS,
    sql.hidden_ratings(mask="drop"),
    sql.neighbor_lists(),
    sql.scores(),
    sql.top_scored_items(unseen=True),
    """SELECT user_id, count(rank) AS n_recommended, count(actual) AS n_hits,
        min(rank) FILTER (actual IS NOT NULL) AS first_hit_rank
    FROM (SELECT DISTINCT user_id FROM hidden)
    LEFT JOIN best USING (user_id) LEFT JOIN hidden USING (user_id, item_id) GROUP BY user_id""",
)

COMPARE_HIT_RATES = sql.query(
    sql.CURRENT_RATINGS,
    sql.hidden_ratings(mask="drop"),
    sql.neighbor_lists(),
    sql.scores(),
    sql.segments(rated="own"),
    sql.ITEM_CLUSTERS,
    """likes AS (
        SELECT item_id AS id, count(*) AS n_liked
        FROM rated ANTI JOIN hidden USING (user_id, item_id) WHERE rating = 5 GROUP BY ALL)""",
    """offers AS (
        SELECT 'knn' AS model, user_id, item_id, score FROM scores
        UNION ALL
        SELECT 'segment', user_id, item_id, coord
        FROM segments JOIN user_centers USING (cluster_id) WHERE coord > 0
        UNION ALL
        SELECT 'content', user_id, member.id, coalesce(n_liked, 0)
        FROM (SELECT user_id, min(item_id) AS id FROM own WHERE rating = 5 GROUP BY ALL)
        JOIN clusters USING (id) JOIN clusters member USING (cluster_id)
        LEFT JOIN likes ON likes.id = member.id)""",
    """lists AS (
        SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id) rank
        FROM offers ANTI JOIN own USING (user_id, item_id) QUALIFY rank <= 8)""",
    """per_user AS (
        SELECT model, count(rank) AS listed, count(actual) AS hits,
            min(rank) FILTER (actual IS NOT NULL) AS first_hit
        FROM (SELECT DISTINCT unnest(['knn', 'segment', 'content']) AS model, user_id FROM hidden)
        LEFT JOIN lists USING (model, user_id) LEFT JOIN hidden USING (user_id, item_id)
        GROUP BY model, user_id)""",
    """SELECT model, count(hits) AS n_users, coalesce(sum(listed), 0)::BIGINT AS n_recommended,
        coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(sign(hits)) AS hit_rate,
        avg(if(hits = 0, 0, 1 / first_hit)) AS mean_reciprocal_rank
    FROM unnest(['knn', 'segment', 'content']) models(model) LEFT JOIN per_user USING (model)
    GROUP BY model""",
)

CENTROID_HOLDOUT_ERROR = sql.query(
    sql.CURRENT_RATINGS,
    sql.hidden_ratings(users="rated"),
    sql.segments(rated="own"),
    """SELECT cluster_id, count(DISTINCT user_id) AS n_users,
        avg((coalesce(coord, 0) - actual) ** 2) AS mse, sqrt(mse) AS rmse
    FROM hidden JOIN segments USING (user_id) LEFT JOIN user_centers USING (cluster_id, item_id)
    GROUP BY cluster_id""",
)
