"""Offline collaborative filtering on Spark.

Derives ratings from event logs and computes Slope One predictions from them. User embeddings are
learned from a graph of users who rated the same items, then clustered so that predictions can be
computed within each cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with their tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
