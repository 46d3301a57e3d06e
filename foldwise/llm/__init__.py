"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- A word is a sequence of characters other than ASCII whitespace.
- Duplicate rows and duplicate or null ids are allowed. Each operator documents how it handles them.
- An operator that adds columns overwrites input columns of the same name. Names that start with two
  underscores are reserved for temporary columns and may be dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
