"""Operators and queries that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Task code travels with the query, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
