"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. See `corpus` for
how nulls, duplicates and extra columns are handled. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
