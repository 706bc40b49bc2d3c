"""Text preparation for language-model training: filter, deduplicate, decontaminate, mix and format.

A document table has an integer ``doc_id`` and a ``text`` column. All operators follow these
conventions, with operator-specific details in their own docstrings:

* Null text is treated as an empty string. Text is never truncated.
* A document is identified by the combination of id and text. Ids may repeat, and nulls sort last.
* Reports return one row per input row and read only the columns they name.
* Filters and rewrites preserve the input columns, regardless of their names.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
