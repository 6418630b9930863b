"""Text corpus preparation for language-model training: filtering, deduplication, search and tokenization.

Operators take documents with an integer ``doc_id`` and a ``text``. Both are nullable and duplicate rows are allowed.
Operators that return documents pass other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
