"""Prepare text corpora for language-model training: filtering, deduplication, archives and mixing.

All operators handle edge cases the same way. Null text is treated as empty. Each row is evaluated
on its own text, so duplicate rows produce duplicate results and rows that share an id may produce
different ones. Unused input columns are ignored, or overwritten if the operator outputs a column
with the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
