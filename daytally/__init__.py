"""daytally: a Spark-native engine that reconciles daily source files against the
tables loaded from them.

For every business day it compares control totals (settled volume and revenue) of
the day's landed file with the processed table, gives a verdict with signed
variances, flags days whose file never arrived, and isolates the line items that
differ or exist on one side only.  Everything is a lazy DataFrame built from
Spark's own expressions, so one plan serves one day or every day at once.
"""

from daytally.spec import Measure, ReconSpec, DEFAULT_SPEC

__all__ = ["Measure", "ReconSpec", "DEFAULT_SPEC"]
