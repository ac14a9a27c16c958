"""Text corpus preparation for language-model training: filtering, deduplication, scanning and mixing.

Operators take a DataFrame with ``doc_id`` and ``text``. Reporting operators read no other columns. Operators that
filter or rewrite pass all other columns through unchanged, regardless of name. Null text is treated as empty.
Texts are always read in full, so a task's memory use scales only with the longest single text.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
