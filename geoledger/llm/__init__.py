"""Preparation of text corpora for language-model training, as Spark jobs.

Nothing else in the library depends on this subpackage. Its functions take
DataFrames and return DataFrames; the ``*_job`` functions read whole tables from
a data folder. Python work runs in Arrow batches inside Spark tasks. The code of
this subpackage travels with its tasks, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
