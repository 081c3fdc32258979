"""DuckDB reference queries for the jobs in :mod:`.item_clusters` without random initialisation."""

from tastemap.plans import shared_sql as sql

_SEEDS = """seeds AS (
    SELECT user_id, min(item_id) AS seed_item_id, count(*) AS n_liked
    FROM rated WHERE rating = 5 GROUP BY user_id)"""

_SEEDED = (
    sql.CURRENT_RATINGS,
    sql.ITEM_CLUSTERS,
    _SEEDS,
    """seeded AS (
        SELECT user_id, seed_item_id, cluster_id FROM seeds JOIN clusters ON id = seed_item_id)""",
)

# Model IDs are encoded as 100 * fold + k.
_COST_GRID = (
    sql.ITEM_VECTORS,
    sql.folds("valid", 10),
    """training AS MATERIALIZED (
        SELECT unnest(range(100 * every.fold + 2, 100 * every.fold + 11)) AS model, id,
            row_number() OVER (PARTITION BY every.fold ORDER BY position) - 1 AS place
        FROM range(10) every(fold) JOIN folds ON folds.fold IS DISTINCT FROM every.fold)""",
    "listed AS MATERIALIZED (FROM item_vectors WHERE value <> 0 OR dim = 1)",
    """first_rows AS MATERIALIZED (
        SELECT model, place AS cluster_id, dim, value AS coord
        FROM training JOIN listed USING (id) WHERE place < model % 100)""",
    sql.trained_centers(
        "listed", "first_rows", "(model, id) IN (SELECT (model, id) FROM training)"
    ),
    sql.nearest_centers("placed", "listed", "trained"),
    """costs AS (
        SELECT fold, model % 100 AS k, sum(sq_distance) AS cost,
            row_number() OVER (PARTITION BY fold ORDER BY cost, k) = 1 AS wins
        FROM placed JOIN folds USING (id) WHERE fold = model // 100 GROUP BY fold, k)""",
)

LIKED_ITEMS = sql.query(
    sql.CURRENT_RATINGS, "SELECT user_id, item_id FROM rated WHERE rating = 5"
)

SEED_ITEMS = sql.query(sql.CURRENT_RATINGS, _SEEDS, "SELECT * FROM seeds")

SEED_CLUSTER = sql.query(*_SEEDED, "SELECT * FROM seeded")

ASSIGN_ITEM_CLUSTERS = sql.query(
    sql.ITEM_CLUSTERS, "SELECT id AS item_id, cluster_id, sq_distance FROM clusters"
)

ITEM_CLUSTER_COST = sql.query(
    sql.ITEM_CLUSTERS,
    """SELECT cluster_id, count(id) AS n_items, coalesce(sum(sq_distance), 0) AS cost,
        sum(cost) OVER () AS total_cost
    FROM (SELECT DISTINCT cluster_id FROM item_centers) LEFT JOIN clusters USING (cluster_id)
    GROUP BY cluster_id""",
)

CLUSTER_MEMBERS = sql.query(
    *_SEEDED,
    """SELECT user_id, id AS item_id, seed_item_id, cluster_id
    FROM seeded SEMI JOIN test_users USING (user_id) JOIN clusters USING (cluster_id)""",
)

CONTENT_RECOMMEND_RANKED = sql.query(
    *_SEEDED,
    """candidates AS (
        SELECT id AS item_id, cluster_id, count(user_id) AS n_liked
        FROM clusters LEFT JOIN rated ON id = rated.item_id AND rating = 5 GROUP BY ALL)""",
    """SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY n_liked DESC, item_id) AS rank,
        item_id, seed_item_id, cluster_id, n_liked
    FROM seeded JOIN candidates USING (cluster_id) ANTI JOIN rated USING (user_id, item_id)
    QUALIFY rank <= 8""",
)

COLD_START_ITEMS = sql.query(
    sql.CURRENT_RATINGS,
    sql.ITEM_CLUSTERS,
    """SELECT id AS item_id, cluster_id, count(rating) OVER (PARTITION BY cluster_id) AS n_ratings,
        avg(rating) OVER (PARTITION BY cluster_id) AS predicted
    FROM clusters LEFT JOIN rated ON id = rated.item_id QUALIFY rating IS NULL""",
)

REFINE_ITEM_CENTERS = sql.query(
    sql.ITEM_VECTORS,
    sql.trained_centers("item_vectors", "item_start"),
    sql.nearest_centers("placed", "item_vectors", "trained"),
    "widest AS (SELECT max(dim) FROM (FROM item_vectors UNION ALL BY NAME FROM item_start))",
    """SELECT cluster_id, dim::INT AS feature_no, coalesce(coord, 0) AS coord,
        (SELECT count(*) FROM placed WHERE placed.cluster_id = grid.cluster_id) AS n_items
    FROM (SELECT DISTINCT cluster_id, unnest(range(1, (FROM widest) + 1)) AS dim
          FROM item_centers) grid
    LEFT JOIN trained USING (cluster_id, dim)""",
)

ITEM_CV_GRID = sql.query(*_COST_GRID, "SELECT fold, k, cost FROM costs")

ITEM_CV_ERROR = sql.query(
    *_COST_GRID,
    """SELECT k, sum(cost) AS total_cost, avg(cost) AS mean_cost,
        count(*) FILTER (wins) AS folds_won,
        row_number() OVER (ORDER BY total_cost, k) = 1 AS is_best
    FROM costs GROUP BY k""",
)

BEST_K = sql.query(*_COST_GRID, "SELECT fold, k, cost FROM costs WHERE wins")

KMEANS_TEST_COST = sql.query(
    sql.ITEM_VECTORS,
    sql.trained_centers("item_vectors", "item_start", f"{sql.split('id')} = 'train'"),
    sql.nearest_centers("placed", "item_vectors", "trained"),
    f"""SELECT split, count(id) AS n_items, coalesce(sum(sq_distance), 0) AS cost
    FROM unnest(['train', 'test']) sides(split) LEFT JOIN placed ON split = {sql.split("id")}
    GROUP BY split""",
)

DESCRIBE_ITEM_CLUSTERS = sql.query(
    sql.ITEM_CLUSTERS,
    """centred AS (
        SELECT cluster_id, id, dim, value, avg(value) OVER (PARTITION BY cluster_id, dim) AS own,
            avg(value) OVER (PARTITION BY dim) AS overall
        FROM item_vectors JOIN clusters USING (id)),
    listed AS (
        SELECT cluster_id, 'feature' AS kind, dim::BIGINT AS id, any_value(own - overall) AS value
        FROM centred JOIN stats ON dim = feature_no WHERE std > 0 GROUP BY cluster_id, dim
        UNION ALL
        SELECT cluster_id, 'item', id, sum((value - own) ** 2) FROM centred GROUP BY ALL)""",
    """SELECT cluster_id, kind,
        row_number() OVER (PARTITION BY cluster_id, kind
            ORDER BY round(if(kind = 'item', value, -abs(value)), 9), id) AS rank,
        id, title, value
    FROM listed LEFT JOIN item_titles ON kind = 'item' AND id = item_id QUALIFY rank <= 8""",
)
