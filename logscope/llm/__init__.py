"""Text corpus preprocessing for language model training.

Nothing else in logscope imports this package, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need logscope installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
