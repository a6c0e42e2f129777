"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with `doc_id` (long) and `text` columns. Operators read only the columns they
reference, so extra columns are allowed. Nothing else in feedlens depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
