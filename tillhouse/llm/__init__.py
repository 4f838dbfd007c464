"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this subpackage by value, so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
