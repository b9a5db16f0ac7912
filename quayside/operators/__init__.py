"""Table transforms. Each returns a DataFrame and leaves persisting it to the caller."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
