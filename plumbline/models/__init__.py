"""Price models: preprocessing, five regressor types, model selection and persistence."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
