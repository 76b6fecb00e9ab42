"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its batch helpers are pickled by value, so
executors need numpy, pyarrow and zstandard but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
