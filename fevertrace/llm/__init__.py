"""Operators that turn a corpus of documents into training data for language models.

Annotation operators preserve all rows and columns, except that their output columns overwrite
existing columns of the same name. Filter operators leave the schema unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
