"""Corpus preparation for language-model training, on Spark.

Each module holds one operator over a DataFrame of documents, pages or
vectors; ``queries`` applies them to landed tables. Nothing outside this
subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
