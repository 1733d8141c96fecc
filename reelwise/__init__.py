"""Recommendation jobs for a video service and its app store, built on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` micro-batch processing, and ``plans`` the runnable jobs that
compose them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
