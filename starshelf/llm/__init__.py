"""Prepare text for LLM training: extraction, identification, deduplication, tokenization, packing and sharding.

Operators take a DataFrame and the names of its input columns. Unless documented otherwise, they preserve all
input rows and columns, and an output column overwrites an input column of the same name. Temporary columns use
names that cannot collide with the input's. Nothing else in the library imports this package.

Operators that run Python lower the session's ``spark.sql.execution.arrow.maxBytesPerBatch`` if it is not set.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
