"""Operators for preparing language-model training data: filters, de-duplication, scoring, search, packing.

Each module holds one operator, a function of DataFrames, and a ready-made job
``(spark, folder) -> DataFrame`` that applies it to a whole table of the folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
