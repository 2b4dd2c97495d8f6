"""Operators that turn a raw crawl into training data for language models.

Operators take and return DataFrames. Unless documented otherwise, they pass all input columns
through and overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
