"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators read only the columns they document and ignore all others, regardless of their names.
IDs are integers, and rows that share an ID are treated as duplicates of the same row.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
