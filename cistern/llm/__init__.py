"""Prepare text corpora for language-model training: filter, deduplicate, mix, pack and shard.

Operators take a DataFrame of documents with at least an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise:

- null text is treated as empty, and words are delimited by ASCII whitespace;
- ids may be null or duplicated, and null ids sort last;
- output columns overwrite input columns of the same name, and no other names are reserved;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
