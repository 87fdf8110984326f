"""Payment-fraud scoring on Spark: ingestion, features, models, review queues and monitoring."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
