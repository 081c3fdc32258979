"""DuckDB reference queries for the jobs in :mod:`.end_to_end` without random initialisation."""

from tastemap.plans import shared_sql as sql

KNN_RECOMMEND = sql.query(
    sql.RATINGS_FROM_FILE,
    sql.TITLE_FILE,
    "own AS (FROM rated)",
    sql.neighbor_lists(pad=True),
    sql.scores(),
    sql.top_scored_items(unseen=False),
    """SELECT user_id, rank, item_id, title, support, score
    FROM best LEFT JOIN titles USING (item_id)""",
)

KNN_TUNE = sql.query(
    sql.RATINGS_FROM_FILE,
    sql.holdout_predictions(85, 95, users="rated"),
    f"""SELECT k, count(actual) AS n_hidden, count(predicted) AS n_predicted,
        avg((predicted - actual) ** 2) AS mse, sqrt(mse) AS rmse,
        {sql.is_best("mse", "k")} AS is_best
    FROM range(85, 96) grid(k) LEFT JOIN guesses USING (k) GROUP BY k""",
)
