"""Build, publish and query faceted table releases with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize library code with each task so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
