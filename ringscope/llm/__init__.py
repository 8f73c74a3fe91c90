"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Ship the functions that run inside tasks with their job, so that executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
