"""Condition monitoring for fleets of machines, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
