"""Ensembles of regression trees: random forest, gradient boosting and AdaBoost.R2.

Every tree split is chosen from statistics that Spark aggregates over all training rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules["fareloom"])
