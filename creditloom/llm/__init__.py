"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with a bigint ``doc_id`` and a string ``text``. Both are nullable, duplicate ids and
rows are allowed, and other columns may have any name. Spark handles partitioning and shuffling. Within a task, NumPy
and Arrow process blocks of a few megabytes, or a single text if it exceeds the block size.
"""

import sys

from pyspark import cloudpickle

# Every module has code that runs in tasks. Pickle by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
