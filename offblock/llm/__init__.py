"""LLM training data preparation: extraction, filtering, deduplication, tokenization and batching.

Operators take and return DataFrames. Spark handles partitioning and shuffles, and NumPy or Arrow
does the computation within each task. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
