"""Quality control for a bacterial sequencing laboratory, as Spark jobs over all samples at once."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value,
# so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
