"""Prepare text corpora for training language models: extract, filter, deduplicate, decontaminate and mix.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators handle edge cases consistently:

- A null text has no words and no lines. Texts are never truncated, regardless of length.
- Rows with the same id and text count as one document, and each row receives that document's result. Rows with the
  same id but different text are different documents.
- Operators that keep the first document order by ascending id. Rows with a null id are excluded from that ordering,
  so deduplication leaves them unchanged and never removes other content as a duplicate of them.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
