"""Euclidean k-means over sparse vectors.

Vectors (``id, dim, value``) and centres (``cluster_id, dim, coord``) are stored in long format.
Missing entries are implicitly 0, and an all-zero vector or centre stores one explicit 0.

Spark ML's k-means does not accept initial centres, stores centres densely, and fits one model at a
time, whereas cross-validation with restarts needs hundreds of fits. :mod:`.trainer` updates many
sparse models in each pass over the data, regardless of their size.
"""

from tastemap.operators.kmeans.online import absorb
from tastemap.operators.kmeans.settings import KMeansSettings
from tastemap.operators.kmeans.training import (
    Validation,
    assign,
    fit,
    own_and_next,
    refine,
)

__all__ = [
    "KMeansSettings",
    "Validation",
    "absorb",
    "assign",
    "fit",
    "own_and_next",
    "refine",
]
