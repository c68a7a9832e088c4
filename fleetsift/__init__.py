"""Detect anomalies in the node and pod metrics of a container fleet with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
