"""Preparation of text corpora for training language models, as Spark jobs.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column (or
the columns their docstrings name) and return DataFrames. Work inside a task
is done on whole Arrow batches with numpy; Spark does the partitioning,
counting and joining. Texts are never cut to a prefix.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions for tasks carry their code, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
