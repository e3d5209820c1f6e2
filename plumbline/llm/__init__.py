"""Operators that prepare a text corpus for training: filtering, deduplication and tokenization.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Null text
is treated as empty. Each input row produces one output row, including duplicate rows and rows with
a null id. An empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
