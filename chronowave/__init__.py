"""Estimate a person's age from multichannel EEG recordings on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors need numpy and pyarrow
# but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
