"""tessera: feature engineering, profiling, matching and modelling jobs on Spark.

Every public function is lazy and returns a DataFrame (or a fitted MLlib
model).  Query functions in ``tessera.plans`` take ``(spark, base_dir)``,
read the raw tables under ``base_dir`` and return the result DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's own functions to Python workers by value, so pandas UDFs
# and grouped-map functions work on executors that do not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
