"""Settings for k-means training."""

from typing import NamedTuple

from tastemap import defaults


class KMeansSettings(NamedTuple):
    iterations: int = defaults.KMEANS_ITERATIONS
    tolerance: float = defaults.KMEANS_TOLERANCE
    starts: int = defaults.KMEANS_STARTS
    seed: int = defaults.SEED
    broadcast_cells: int = 5_000_000
    """Maximum coordinates to broadcast or collect at once (60 MB). Larger sets stay distributed."""
