"""Operators that prepare a text corpus for training language models.

Each takes `docs`, a DataFrame with an integer `doc_id` column and a `text` column. Unless an
operator documents otherwise, null text is treated as empty, ids may be null or duplicated, every
input row is counted and gets a result, and empty input produces empty output. Other columns pass
through unchanged, except that a result column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
