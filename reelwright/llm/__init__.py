"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each function reads only its
documented columns and ignores all others regardless of name; treats null text as empty; returns one row per
input row, even for null and duplicate ids; and returns no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
