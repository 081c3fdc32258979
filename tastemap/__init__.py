"""Recommenders on Spark: user-based kNN, k-means segments, item clusters and their evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
