"""Build and analyse a graph of genes, proteins and diseases with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks, so that this package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
