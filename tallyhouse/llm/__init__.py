"""Operators that turn a crawled corpus into training data for language models.

The per-batch helpers run in the executors' Python workers; registering the package
with Spark's pickler ships them with each task, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
