"""Competitor review extraction from stored HTTP fetches: listing pages, product links and review responses."""

import sys

from pyspark import cloudpickle

# Pickle the HTML and JSON parsers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
