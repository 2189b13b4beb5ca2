"""vaultline: Data Vault 2.0 loading and querying on Spark DataFrames.

Hash keys and hashdiffs, insert-only hub/link/satellite loaders, point-in-time
tables, business rules, star-schema marts and data-quality checks, all built
from built-in Spark expressions so that Catalyst plans and scales the work.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions sent to executors (Pandas UDFs) carry this package's code with
# them, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
