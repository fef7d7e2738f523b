"""stationflow: station-level demand analytics for bike-share networks on Spark.

The library turns raw trip lines into hourly outflow, inflow and net demand per
station, densifies them into a station x hour panel with calendar, lag and
weather features, audits the panel for leakage, and trains and evaluates
forecasts.  Every step is a ``DataFrame -> DataFrame`` function; the jobs in
:mod:`stationflow.jobs` wire them to the raw tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (archive readers, grouped model fits)
# travel to the executors by value, so a cluster needs no install of this
# package on its workers.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
