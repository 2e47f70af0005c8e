"""Operators that prepare a text corpus for language-model training.

The subpackage is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
