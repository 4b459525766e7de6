"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its kernels without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
