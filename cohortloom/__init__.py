"""E-commerce customer analytics on Apache Spark.

Builds recency, frequency, monetary and satisfaction (RFMS) features from raw orders, and uses
them for customer segmentation, cluster validation, drift monitoring and marketing personas.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
