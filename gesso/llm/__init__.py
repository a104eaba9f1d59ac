"""Operators that prepare a text corpus for training language models.

Documents are rows with a `doc_id` (bigint) and a `text`. Nothing else in Gesso imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
