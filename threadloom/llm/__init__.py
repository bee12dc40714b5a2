"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames plus the function that applies it to a
folder of tables. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
