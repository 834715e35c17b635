"""oleaje: Spark jobs that locate, load and catalogue survey microdata published in waves.

The package is pickled by value into Python workers, so executors run its
UDFs and data sources without having it installed.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
