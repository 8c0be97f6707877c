"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and returns every input row
with its output columns appended. Unless its docstring says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows are preserved and get identical results. Null or duplicate ``doc_id`` values pass through.
- Other columns pass through, including nulls. An input column with the same name as an output column is overwritten.
- Empty input produces an empty DataFrame with the usual output schema.

If the session has no Arrow batch size limit, the first operator that runs Python sets one for the rest of the session.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
