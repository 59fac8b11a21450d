"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library imports
this package. Its task code is pickled by value and shipped with each job, so executors need only
its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
