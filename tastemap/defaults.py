"""Default settings for the three recommenders. Operators accept overrides as arguments."""

# Neighbour model: list sizes, low-overlap penalty and hyperparameter grids.
N_NEIGHBORS = 91
N_RECOMMENDATIONS = 8
OVERLAP_PENALTY = 5
HOLDOUT_PER_USER = 6
NEIGHBOR_GRID = range(85, 96)
CLOSENESS_GRID = range(2, 6)
PENALTY_GRID = (0, 1, 5, 10, 25)

# Train/test split at the user or item level.
SEED = 42
TEST_FRACTION = 0.1

# Parameters for a single k-means fit.
KMEANS_ITERATIONS = 10
KMEANS_TOLERANCE = 1e-5
KMEANS_STARTS = 10

# User segments: default k, plus the grid and fold count for cross-validation.
USER_SEGMENTS = 120
USER_SEGMENT_GRID = range(80, 141, 10)
USER_FOLDS = 5

# Item clusters: default k, plus the grid and fold count for cross-validation.
ITEM_CLUSTERS = 7
ITEM_CLUSTER_GRID = range(2, 11)
ITEM_FOLDS = 10

# The rating that counts as liking an item, and the number of timestamp buckets.
LIKED_RATING = 5.0
TIMESTAMP_BUCKETS = 10
