"""DuckDB reference queries for the jobs in :mod:`.splits`."""

from tastemap.plans import shared_sql as sql

TRAIN_TEST_SPLIT = sql.query(
    sql.CURRENT_RATINGS,
    sql.VALID_ITEMS,
    f"""SELECT kind, id, {sql.split("id")} AS split
    FROM (SELECT 'user' AS kind, user_id AS id FROM rated UNION SELECT 'item', id FROM valid)""",
)

ASSIGN_FOLDS = sql.query(
    sql.CURRENT_RATINGS,
    sql.folds(sql.user_vectors(), 5),
    "SELECT id AS user_id, position, fold FROM folds",
)

FOLD_TRAINING_ROWS = sql.query(
    sql.VALID_ITEMS,
    sql.folds("valid", 10),
    """SELECT every.fold, id AS item_id
    FROM range(10) every(fold) JOIN folds ON folds.fold IS DISTINCT FROM every.fold""",
)
