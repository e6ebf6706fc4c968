"""Turn web crawls into versioned, searchable tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
