"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, decontaminate, pseudonymise, count and mix documents in a
DataFrame with the columns ``doc_id`` and ``text``. Each reads only its documented columns, so extra
columns can have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
