"""Bilateral trade analytics on Spark: from raw customs reports to export forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few NumPy helpers that run inside tasks by value, so this package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
