"""Football results on Spark: ingestion, cleaning, league analytics, streaming and forecasting."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
