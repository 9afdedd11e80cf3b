"""Corpus preparation for LLM training: filtering, near-duplicate detection, data mixing and sequence packing.

The package is pickled by value, so executors need its dependencies installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
