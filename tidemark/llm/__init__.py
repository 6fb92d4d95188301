"""Operations that turn a corpus of texts into training data: quality
filtering, near-duplicate and repeated-passage removal, redaction, mixing,
packing, sharding and chat formatting."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
