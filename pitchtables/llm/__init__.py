"""Operators for preparing text corpora: scoring, deduplication, decontamination, encoding.

Executors need not have this package installed: functions that run inside
tasks travel with the job.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
