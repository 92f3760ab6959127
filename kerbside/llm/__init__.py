"""Prepare text corpora for language model training.

Unless an operator states otherwise, documents have ``doc_id`` and ``text`` columns, and:

- Rows with the same ``doc_id`` are duplicates of one document.
- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect processing, regardless of their names. Operators that return documents
  pass them through, but an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors can run the Arrow functions without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
