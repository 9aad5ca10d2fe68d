"""LLM training data preparation: filter, deduplicate, tokenize and pack.

Nothing else in docketlens imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need docketlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
