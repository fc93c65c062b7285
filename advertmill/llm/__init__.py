"""Operators that turn a document corpus into training data for language models.

Each operator reads only the columns listed in its docstring, so extra input columns cannot cause name collisions.
Null text is treated as empty unless documented otherwise, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
