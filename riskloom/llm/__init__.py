"""Preparation of text corpora for language-model training, as Spark jobs.

Functions that run inside tasks are sent to the executors by value, so the package need only be
installed where the session is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
