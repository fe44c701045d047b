"""Machine learning models that impute missing posting fields and rank beyond keyword matches."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
