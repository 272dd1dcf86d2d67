"""Text preparation for language model training: filtering, deduplication, search, tokenization, packing and sharding.

The rest of the library does not depend on this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
