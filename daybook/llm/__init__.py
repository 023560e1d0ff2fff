"""Corpus preparation for LLM training: extraction, scanning, deduplication, mixing and tokenization.

The rest of the library doesn't import this package. Operators take and return DataFrames, and
``queries`` applies each one to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
