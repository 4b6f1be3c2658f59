"""seatwise: election analytics as Spark DataFrame jobs.

Raw election inputs (precinct count reports, fetched result pages, candidate
rosters, individual ballots) are turned into clean vote tables, party seats,
bank seats and per-candidate outcomes under four election rules, plus
comparative reports and co-voting measures.  Every operator is keyed by
contest, so one job handles any number of districts and elections.
"""

__version__ = "0.1.0"

# Functions that run inside Spark tasks (page parsing, workbook codecs, scaling,
# streaming state) are shipped to the Python workers by value, so executors
# need no installed copy of this package.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
