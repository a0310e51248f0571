"""Operators that prepare text, web pages and conversations as training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its third-party dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
