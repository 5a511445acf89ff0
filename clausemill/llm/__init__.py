"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with each job,
so executors need NumPy, PyArrow, xxhash and tokenizers but do not need this library installed.

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
