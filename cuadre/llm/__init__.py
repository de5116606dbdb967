"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and text is never truncated;
- each input row produces one output row, even if its ``doc_id`` is duplicated or null; empty input gives empty output;
- other columns never affect the result, and an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed. Models are serialized in the task
# closure, which Spark broadcasts; an explicit broadcast variable would pickle their classes by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
