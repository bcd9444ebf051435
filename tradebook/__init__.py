"""Order, trade and P&L analytics for a broker-dealer, written as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy helpers used in tasks are serialised with those tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
