"""Operators that prepare a text corpus for language model training. See this package's README.md for usage.

Unless documented otherwise, an operator returns each input row exactly once, with the input columns
plus its own output columns. An output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
