"""Spark jobs that turn sales, text and image tables into model inputs, forecasts and scores."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
