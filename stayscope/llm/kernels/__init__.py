"""NumPy code that runs inside tasks, on one Arrow batch at a time.

It travels with the tasks that use it, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
