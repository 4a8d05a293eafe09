"""shelfwise: retail point-of-sale analytics and ledger/voucher processing on Apache Spark.

The package is a set of DataFrame -> DataFrame transformations grouped by concern:

* ``sources``   -- declared-schema table readers, raw dump readers and sinks
* ``functions`` -- column expressions (date/time parsing, store codes, bands, tax tokens)
* ``operators`` -- reusable relational building blocks (first-row dedupe, ordered
  carry-forward, ordered collection, lookback flags, dense grids)
* ``plans``     -- the reports, ledger reshaping and accounting-document jobs
* ``streaming`` -- Structured Streaming versions of the dump-driven jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package runs inside Python workers (archive and workbook decoding,
# document delivery) are shipped by value, so executors need no install of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
