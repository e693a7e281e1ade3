"""A Spark warehouse and retrieval library for economic indicators and related reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task-side Python helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
