"""Operators that prepare text corpora and embeddings for model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so that the
# package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
