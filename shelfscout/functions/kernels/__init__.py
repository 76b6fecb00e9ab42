"""Batch kernels for the few operations that Spark's built-in functions cannot do in linear time.

They run inside Arrow UDFs and are pickled by value, so executors need numpy and pyarrow but do
not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
