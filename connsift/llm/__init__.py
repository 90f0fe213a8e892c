"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator returns
every input row with additional columns. Output columns overwrite input columns of the same name, and
all other columns pass through. Duplicate rows are preserved, and empty input produces empty output.
Texts are always processed whole, so task memory scales with the longest text, not the table size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
