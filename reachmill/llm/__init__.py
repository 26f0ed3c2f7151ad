"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with `doc_id` and `text` columns. Functions that run in Python workers are pickled
by value, so executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
