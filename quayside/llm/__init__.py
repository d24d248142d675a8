"""Operators that turn crawled documents into training data for language models.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Operators read only
the columns they document, so other columns can have any name. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
