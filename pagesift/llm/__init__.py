"""Operators that turn a crawl into training data for language models.

Nothing else in ``pagesift`` depends on this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value in task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
