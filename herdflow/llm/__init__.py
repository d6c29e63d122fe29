"""Text corpus preparation for language-model training: cleaning, deduplication and tokenisation."""

import sys

from pyspark import cloudpickle

# Serialise task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
