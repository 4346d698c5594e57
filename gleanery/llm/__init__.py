"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, ``documents`` is a DataFrame with a bigint ``doc_id`` and a string ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
