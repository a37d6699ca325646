"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames, and the thin jobs that apply it to
the landed tables. Nothing else in the package imports this one.
"""

import sys

from pyspark import cloudpickle

# Functions travel to executors by value, so that workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
