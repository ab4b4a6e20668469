"""Earshot: artist recommendations and audience targeting from listening data.

PySpark jobs that turn a music service's play and click logs into a user-artist factor model,
push notification audiences and click reports.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the numpy helpers used in tasks are serialized with them. Executors then
# need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
