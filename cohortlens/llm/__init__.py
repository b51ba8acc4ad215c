"""Operators that turn raw web pages, documents and conversations into training data."""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
