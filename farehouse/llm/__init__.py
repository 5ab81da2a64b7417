"""Operators that turn raw text into training data for language models.

All operators follow three conventions. A *word* is a run of characters other than ASCII whitespace. Texts are never
truncated, regardless of length. An operator that adds columns overwrites existing columns of the same name and
preserves the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow, xxhash and tokenizers installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
