"""Text preprocessing for language-model training: extract, filter, deduplicate, decontaminate, count and pack.

Nothing else in the library depends on this package. Its helpers are pickled by value and shipped with the
tasks, so executors need NumPy, PyArrow, xxhash and tokenizers but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
