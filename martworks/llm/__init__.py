"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables. Nothing
outside this package imports it. Its functions travel with the tasks that run them, so
the package needn't be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
