"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns, both of which may contain
duplicates and nulls. Any other column is ignored or passed through unchanged, regardless of its
name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
