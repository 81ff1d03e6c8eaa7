"""tillroll: a Spark-native retail warehouse, data-quality and forecasting library.

Raw point-of-sale lines are validated, deduplicated and loaded into a normalised
layer, a star schema and a flat detail mart; quality checks are logged; daily
revenue series are profiled, smoothed, modelled and forecast per branch; and
extracts are written for BI tools.  Every step is a DataFrame transformation,
so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's code with every UDF (pickle by value), so executors
    # run the per-series solvers without the package being installed on them.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
