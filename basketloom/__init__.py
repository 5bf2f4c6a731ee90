"""Spark jobs that generate product recommendations from purchases and user tags.

``plans`` and ``streaming`` contain the runnable jobs, ``operators`` their DataFrame
transformations, ``sources`` the I/O layer, and ``functions`` column expressions and array helpers.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
