"""Retail customer analytics on Apache Spark.

``plans`` holds the ready-to-run entry points. They are assembled from ``operators`` (DataFrame transformations),
``functions`` (column expressions), ``jobs`` and ``streaming`` (pipelines that persist results) and ``sources`` (I/O).
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors can run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
