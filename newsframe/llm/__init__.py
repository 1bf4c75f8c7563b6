"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to stored tables.  Nothing else in the library imports this package.
Its functions travel to executors by value, so executors need numpy and pyarrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
