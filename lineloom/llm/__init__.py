"""Prepare a text corpus for language-model training. Nothing else in the library imports this package.

Operators read only their documented columns (`doc_id` and `text` for documents), so extra columns
never cause name collisions. Null text is treated as an empty string. Operators that return their
input rows, such as `drop_near_duplicates`, preserve all columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
