"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each
module documents its algorithm and its handling of nulls, duplicates and empty input. Added columns
replace input columns of the same name, and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
# Task closures must therefore not reference other parts of the library, even indirectly.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
