"""Operators for preparing language-model training data from tables of documents.

Each module holds one operator on DataFrames and a job that applies it to a folder
of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers travel with their tasks, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
