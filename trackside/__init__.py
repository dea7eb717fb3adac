"""Spark pipelines that prepare rail punctuality, station geography and weather for analysis."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run on executors are serialized with each task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
