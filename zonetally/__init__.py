"""Reconcile CSV deliveries as they move from a sender through lake zones into a warehouse."""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python helpers that run inside tasks, so this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
