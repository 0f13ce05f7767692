"""Operators that turn raw text into training data for language models.

All operators follow these conventions; each module documents its own specifics.

- Null text is treated as an empty string, and text is never truncated.
- Rows are never assumed to be unique. A null or duplicate ``doc_id`` passes through unchanged,
  and per-document results have one row per input row.
- An operator reads only the columns it specifies. Any columns it adds overwrite input columns
  of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
