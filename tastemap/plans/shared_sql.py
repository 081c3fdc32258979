"""Shared DuckDB SQL fragments for the ``*_sql`` modules, mostly common table expressions (CTEs).

They favour clarity over speed, using brute-force user-user and vector-centre comparisons.
"""


def query(*parts: str) -> str:
    """Build a query from CTEs and a final SELECT."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


def current_ratings(name: str = "rated", source: str = "ratings") -> str:
    return f"""
{name} AS (
    SELECT user_id, item_id, rating, ts FROM {source} WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""


def split_hash(column: str) -> str:
    return f"('0x' || substr(md5('42:' || {column}), 1, 8))::BIGINT"


def split(column: str) -> str:
    return f"CASE WHEN {split_hash(column)} / 4294967296 >= 0.9 THEN 'test' ELSE 'train' END"


def folds(id_table: str, n_folds: int) -> str:
    """Build the ``folds`` CTE: ``id, position, fold`` for each id in the training split."""
    return f"""
folds AS (
    SELECT id, position, CASE WHEN position // size < {n_folds} THEN position // size END AS fold
    FROM (
        SELECT id, row_number() OVER (ORDER BY {split_hash("id")}, id) - 1 AS position,
            count(*) OVER () // {n_folds} AS size
        FROM (SELECT DISTINCT id FROM {id_table}) WHERE {split("id")} = 'train'))"""


def neighbor_lists(
    k: int = 91,
    pad: bool = False,
    penalty: int = 5,
    own: str = "own",
    rated: str = "rated",
) -> str:
    """Build the ``<own>_lists`` CTE: the k nearest neighbours in ``rated`` per user in ``own``."""
    padding_join = f"""
        RIGHT JOIN (
            SELECT a.user_id, b.user_id AS neighbor_id
            FROM (SELECT DISTINCT user_id FROM {own}) a
            JOIN (SELECT DISTINCT user_id FROM {rated}) b ON a.user_id <> b.user_id
        ) USING (user_id, neighbor_id)"""
    return f"""
{own}_lists AS (
    SELECT user_id, neighbor_id, coalesce(n, 0) AS n_common, coalesce(gaps / n, 0) AS mse,
        coalesce((gaps + {penalty}) / n, 'inf'::DOUBLE) AS distance,
        row_number() OVER (PARTITION BY user_id ORDER BY distance, neighbor_id) AS rank
    FROM (
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n,
            sum((a.rating - b.rating) ** 2) AS gaps
        FROM {own} a JOIN {rated} b ON a.item_id = b.item_id AND a.user_id <> b.user_id
        GROUP BY ALL) {padding_join if pad else ""}
    QUALIFY rank <= {k})"""


def scores(min_k: int = 91, max_k: int = 91) -> str:
    """Build the ``scores`` CTE: item scores from the top k of ``own_lists`` for each k in range."""
    return f"""
scores AS (
    SELECT l.user_id, k, item_id, count(*) AS support, avg(rating) AS mean_rating,
        (sum(rating) * size + support * support) / (support * size) AS score
    FROM (
        SELECT user_id, neighbor_id, k, count(*) OVER (PARTITION BY user_id, k) AS size
        FROM own_lists JOIN range({min_k}, {max_k} + 1) grid(k) ON rank <= k) l
    JOIN rated r ON r.user_id = l.neighbor_id
    GROUP BY l.user_id, k, size, item_id)"""


def top_scored_items(unseen: bool) -> str:
    """Build the ``best`` CTE: each user's top 8 items from ``scores``."""
    return f"""
best AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
    FROM scores {"ANTI JOIN own USING (user_id, item_id)" if unseen else ""}
    QUALIFY rank <= 8)"""


def hidden_ratings(users: str = "rec_requests", mask: str = "zero") -> str:
    """Build ``hidden`` (six held-out ratings per user) and ``own`` (the masked histories)."""
    item_id_expr = (
        "item_id" if mask == "zero" else "CASE WHEN NOT is_hidden THEN item_id END"
    )
    return f"""
marked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY item_id) <= 6 AS is_hidden
    FROM rated WHERE user_id IN (SELECT user_id FROM {users})
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 6),
hidden AS (SELECT user_id, item_id, rating AS actual FROM marked WHERE is_hidden),
own AS (SELECT user_id, {item_id_expr} AS item_id, if(is_hidden, 0, rating) AS rating FROM marked)"""


def holdout_predictions(
    min_k: int,
    max_k: int,
    users: str = "rec_requests",
    mask: str = "zero",
    penalty: int = 5,
) -> str:
    """Build the ``guesses`` CTE: ``support, predicted, carried`` per held-out rating and k."""
    return f"""{hidden_ratings(users, mask)},
{neighbor_lists(max_k, pad=True, penalty=penalty)},
{scores(min_k, max_k)},
guesses AS (
    SELECT user_id, k, item_id, actual, coalesce(support, 0) AS support, score AS predicted,
        coalesce(last_value(score IGNORE NULLS) OVER (
            PARTITION BY user_id, k ORDER BY item_id), 0) AS carried
    FROM (SELECT *, unnest(range({min_k}, {max_k} + 1)) AS k FROM hidden)
    LEFT JOIN scores USING (user_id, k, item_id))"""


def is_best(error: str, tiebreak: str) -> str:
    return f"{error} IS NOT NULL AND row_number() OVER (ORDER BY round({error}, 9), {tiebreak}) = 1"


def feature_stats(items: str = "valid") -> str:
    """Build ``cells`` (the dense feature matrix) and ``stats`` (per feature, over ``items``)."""
    return f"""
cells AS (
    SELECT id, feature_no::INT AS feature_no, coalesce(weight, 0) AS weight
    FROM (SELECT id, unnest(range(1, (SELECT max(feature_no) FROM entries) + 1)) AS feature_no
          FROM valid)
    LEFT JOIN entries USING (id, feature_no)),
stats AS (
    SELECT feature_no, count(*) AS n_items, count(*) FILTER (weight <> 0) AS n_nonzero,
        avg(weight) AS mean, if(min(weight) < max(weight), stddev_samp(weight), 0) AS std
    FROM cells WHERE id IN (SELECT id FROM {items}) GROUP BY feature_no)"""


def nearest_centers(name: str, vectors: str, centers: str) -> str:
    """Build CTE ``name``: nearest-centre assignments as ``model, id, cluster_id, sq_distance``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT model, id, cluster_id, greatest(x + c - 2 * coalesce(dot, 0), 0) AS sq_distance
    FROM (
        SELECT * FROM (SELECT id, sum(value * value) AS x FROM {vectors} GROUP BY ALL),
            (SELECT model, cluster_id, sum(coord * coord) AS c FROM {centers} GROUP BY ALL))
    LEFT JOIN (
        SELECT model, id, cluster_id, sum(value * coord) AS dot
        FROM {vectors} JOIN {centers} USING (dim) WHERE value <> 0 GROUP BY ALL
    ) USING (model, id, cluster_id)
    QUALIFY row_number() OVER (
        PARTITION BY model, id ORDER BY round(sq_distance, 9), cluster_id) = 1)"""


def trained_centers(
    vectors: str, initial_centers: str, train_filter: str = "true"
) -> str:
    """Build ``trained``: centres after ten k-means iterations on rows matching ``train_filter``."""
    ctes, centers = [], initial_centers
    for step in range(1, 11):
        updated_centers = "trained" if step == 10 else f"centers_{step}"
        ctes.append(f"""{nearest_centers(f"nearest_{step}", vectors, centers)},
members_{step} AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY model, cluster_id) AS size
    FROM nearest_{step} member WHERE {train_filter}),
{updated_centers} AS MATERIALIZED (
    SELECT model, cluster_id, dim, sum(value) / size AS coord
    FROM members_{step} JOIN {vectors} USING (id) GROUP BY model, cluster_id, dim, size
    UNION ALL BY NAME
    SELECT * FROM {centers} ANTI JOIN members_{step} USING (model, cluster_id))""")
        centers = updated_centers
    return ",".join(ctes)


def _parse_field(field: str, pattern: str, sql_type: str) -> str:
    text = f"trim({field}, {_WHITESPACE})"
    value = f"TRY_CAST({text} AS {sql_type})"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_integer(field: str) -> str:
    return _parse_field(field, "[+-]?[0-9]{1,18}", "BIGINT")


def _parse_double(field: str) -> str:
    return _parse_field(
        field, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )


_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"
_IS_BLANK = f"coalesce(trim(raw_line, {_WHITESPACE}), '') = ''"

IS_VALID_RATING = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AND rating > 0"
)

CURRENT_RATINGS = current_ratings()

RATINGS_WITH_FEED = current_ratings(
    "fed", "(FROM ratings UNION ALL BY NAME FROM rating_feed)"
)

EVENTS = f"\nevents AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"

REQUESTER_RATINGS = "\nown AS (FROM rated SEMI JOIN rec_requests USING (user_id))"

TEST_USER_RATINGS = "\nown AS (FROM rated SEMI JOIN test_users USING (user_id))"

RATING_FILE = f"""
rating_file AS (
    SELECT line_no, {_parse_integer("f[1]")} AS user_id, {_parse_integer("f[2]")} AS item_id,
        {_parse_double("f[3]")} AS rating, {_parse_integer("f[4]")} AS ts,
        CASE WHEN {_IS_BLANK} THEN 'blank'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN len(f) > 3 AND ts IS NULL THEN 'bad_ts' END AS reason
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM rating_lines))"""

RATINGS_FROM_FILE = f"""{RATING_FILE},
rated AS (
    SELECT user_id, item_id, arg_max(rating, line_no) AS rating
    FROM rating_file WHERE reason IS NULL AND rating > 0 GROUP BY ALL)"""

TITLE_FILE = f"""
title_file AS (
    SELECT line_no, {_parse_integer("f[1]")} AS item_id, f[2] AS title,
        CASE WHEN {_IS_BLANK} THEN 'blank'
            WHEN len(f) < 2 THEN 'too_few_fields'
            WHEN item_id IS NULL THEN 'bad_id' END AS reason
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM title_lines)),
titles AS (
    SELECT item_id, arg_max(title, line_no) AS title
    FROM title_file WHERE reason IS NULL GROUP BY ALL)"""

FEATURE_FILE = rf"""
feature_file AS (
    SELECT line_no, item_id, features,
        CASE WHEN {_IS_BLANK} THEN 'blank'
            WHEN item_id IS NULL THEN 'bad_id'
            WHEN len([e FOR e IN features IF e.feature_no IS NULL OR e.weight IS NULL]) > 0
                THEN 'bad_entry'
            WHEN len(list_filter(features, lambda e, i: e.feature_no > 2147483647
                OR e.feature_no <= if(i = 1, 0, features[i - 1].feature_no))) > 0
                THEN 'bad_index' END AS reason
    FROM (
        SELECT *, {_parse_integer("regexp_replace(t[1], '[.]0$', '')")} AS item_id,
            list_transform(t[2:], lambda w: struct_pack(
                feature_no := {_parse_integer("regexp_extract(w, '^([^:]*):', 1)")},
                weight := {_parse_double("regexp_extract(w, '^[^:]*:(.*)$', 1)")})) AS features
        FROM (SELECT *, regexp_extract_all(raw_line, '[^ \t\r\n]+') AS t FROM feature_lines)))"""

VALID_ITEMS = """
valid AS (
    SELECT item_id AS id, features FROM item_features
    WHERE len(list_filter(features, lambda e, i: NOT coalesce(isfinite(e.weight)
        AND e.feature_no > if(i = 1, 0, features[i - 1].feature_no), false))) = 0),
entries AS (SELECT id, unnest(features, recursive := true) FROM valid)"""

ITEM_VECTORS = f"""{VALID_ITEMS},{feature_stats()},
item_vectors AS MATERIALIZED (
    SELECT id, feature_no AS dim, if(std > 0, weight / std, 0) AS value
    FROM cells JOIN stats USING (feature_no)),
item_start AS (SELECT 0 AS model, cluster_id, feature_no AS dim, coord FROM item_centers)"""

ITEM_CLUSTERS = (
    f"{ITEM_VECTORS},{nearest_centers('clusters', 'item_vectors', 'item_start')}"
)

INITIAL_USER_CENTERS = (
    "(SELECT 0 AS model, cluster_id, item_id AS dim, coord FROM user_centers)"
)


def user_vectors(rated: str = "rated") -> str:
    return f"(SELECT user_id AS id, item_id AS dim, rating AS value FROM {rated})"


def segments(name: str = "segments", rated: str = "rated") -> str:
    """Build CTE ``name``: ``user_id, cluster_id, sq_distance`` for each user in ``rated``."""
    return f"""{nearest_centers(f"{name}_by_id", user_vectors(rated), INITIAL_USER_CENTERS)},
{name} AS (SELECT id AS user_id, cluster_id, sq_distance FROM {name}_by_id)"""
