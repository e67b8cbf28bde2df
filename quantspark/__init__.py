"""quantspark: factor research, portfolio construction and backtesting on Spark.

Every public function takes and returns Spark DataFrames over long, keyed
tables (ticker/date, ticker/fiscal_year, portfolio/date, ...), so one job
covers many securities, dates and portfolios at once.

Python code that runs inside tasks (HTML extraction, small dense solvers) is
shipped to executors by value, so workers need not have the package
installed.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
