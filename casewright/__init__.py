"""Spark jobs for building, reviewing and evaluating case datasets whose labels are determined by long manuals."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
