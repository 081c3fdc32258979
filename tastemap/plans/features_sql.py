"""DuckDB reference queries for the exact jobs in :mod:`.features`."""

from tastemap.plans import shared_sql as sql

FEATURE_STATISTICS = sql.query(
    sql.VALID_ITEMS, sql.feature_stats(), "SELECT * FROM stats"
)

SCALE_FEATURES = sql.query(
    sql.ITEM_VECTORS,
    "SELECT id AS item_id, dim AS feature_no, value AS scaled FROM item_vectors WHERE value <> 0",
)

CENTER_FEATURES = sql.query(
    sql.VALID_ITEMS,
    sql.feature_stats(),
    """SELECT id AS item_id, feature_no, if(std > 0, (weight - mean) / std, 0) AS scaled
    FROM cells JOIN stats USING (feature_no)""",
)

SCALE_HELD_OUT_FEATURES = sql.query(
    sql.VALID_ITEMS,
    sql.feature_stats(f"(FROM valid WHERE {sql.split('id')} = 'train')"),
    f"""SELECT id AS item_id, feature_no, weight / std AS scaled
    FROM cells JOIN stats USING (feature_no)
    WHERE {sql.split("id")} = 'test' AND std > 0 AND weight <> 0""",
)
