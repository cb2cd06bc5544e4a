"""Prepare text corpora for training language models.

The operators take DataFrames with an integer ``doc_id`` and a ``text``, or just a text column. They
read only their documented columns, so other columns may have any name. Null text is treated as
empty, every text is processed in full, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
