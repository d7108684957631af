"""starloom: load raw ride and staff files into analytics-ready tables on Spark.

Subpackages:

- ``functions``: Column expressions that read raw text (lenient integers,
  32-bit floats, wall-clock timestamps, hour buckets, name keys).
- ``operators``: DataFrame operators (mappings and defaults, dimension
  lookups, key audits, nested-record normalisation, data-quality checks,
  graph algorithms).
- ``sources``: readers and writers (CSV and JSON files, catalog tables, JDBC).
- ``plans``: the loads and reports built from them.
- ``streaming``: incremental, restartable versions of the loads.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so UDFs and
# pandas functions run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
