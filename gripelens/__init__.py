"""Classify negative buyer comments by complaint reason using Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors don't need this package installed.
# This rules out functools.cache in this package, because its wrappers are pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
