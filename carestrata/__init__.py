"""Turn free-text clinical notes into feature tables and patient risk segments on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers don't need the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
