"""Graph preparation, neighbourhood sampling and graph attention networks on Spark tables."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
