"""Collect, clean, forecast and score two-channel solar X-ray flux on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
