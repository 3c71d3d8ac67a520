"""Functions that run in Python workers, processing one bounded batch of rows at a time.

They are pickled by value and import nothing else from the library, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
