"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface (DataFrame in,
DataFrame out). :mod:`meteoflow.llm.jobs` applies each of them to the tables
of a folder. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
