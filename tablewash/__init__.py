"""tablewash: clean and profile messy tables with Spark.

The package turns landed roster files, API responses and crawled HTML pages
into tables, cleans them (names, text, duplicates, types, missing values,
outliers, personal data) and reports what it did.  Every data-dependent step
is a *fit* (a few distributed aggregates returning a small plan) followed by
an *apply* (a lazy projection of native Spark expressions), so a fitted plan
can be reused on further data without another pass.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run by Python workers (grouped and batched pandas steps) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
