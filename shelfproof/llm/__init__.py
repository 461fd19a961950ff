"""Prepare a text corpus for training language models.

Operators read only their documented columns, so extra input columns cannot cause name collisions.
Unless documented otherwise, each returns one row per input row (including duplicates), preserves
a null ``doc_id``, treats null text as empty, and returns no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Task code is sent to executors with each job, so they do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
