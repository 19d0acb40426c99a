"""Customs audits and clearance documents for any number of cargo manifests, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
