"""Foldwise: profile corrupted feature tables, train classifiers on them and gate every change, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialised with their tasks.
# Executors then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
