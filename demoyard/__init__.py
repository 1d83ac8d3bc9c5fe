"""Spark jobs that test, package, install and measure a catalog of data demos."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so this package doesn't need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
