"""Operators that prepare a text corpus for training a language model.

Some of them run Python on the executors. That code is pickled by value with each job, so the executors
need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
