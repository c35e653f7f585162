"""Collect, curate, validate and analyse a game store's catalogue on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks.
# Executors then need numpy, pandas and pyarrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
