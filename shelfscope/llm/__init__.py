"""Operators that prepare a text corpus for training language models.

The input is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A document is keyed by both its id and its text, so ids may be null or duplicated.
- Extra columns are ignored, whatever their names; filters pass them through unchanged.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
