"""Preprocess text corpora for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Reports return one row per input row, including duplicate rows and null ids.
- Empty input produces an empty result with the same output schema.
- Extra columns, regardless of name, are ignored by reports and passed through by filters.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
