"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Null text is
treated as empty, and text is never truncated. Other columns are ignored or passed through; a column
added by an operator replaces any existing column with the same name.

Operators that send text to Python workers set `spark.sql.execution.arrow.maxBytesPerBatch` to 2 MB
unless it is already configured in the session.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
