"""Operators that prepare text for training language models: extraction, filtering, deduplication, mixing, encoding.

Nothing else in the library depends on this package. Documents are DataFrames with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
