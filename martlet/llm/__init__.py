"""Text corpus preparation for language model training. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
