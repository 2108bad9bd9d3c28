"""Operators that prepare a text corpus for training language models.

Each module contains an operator, which takes and returns DataFrames, and a job that applies it to the
tables in a directory. Nothing else in siftwell depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
