"""Spark jobs for procurement price analysis and a spending ledger.

The package is organised by role:

* ``functions``  column expressions whose semantics differ from Spark defaults
  (exact means, strict sums, money text, date validation).
* ``operators``  reusable DataFrame-to-DataFrame steps (ranking, top-n,
  histograms, totals rows, column renaming).
* ``sources``    readers and writers: ledger CSV exports, workbooks, datasets.
* ``plans``      the analyses themselves, one function per result table.
* ``streaming``  Structured Streaming versions of the ledger jobs.
"""

import sys

from pyspark import cloudpickle

# Python that runs on executors (CSV header names, workbook parsing) is shipped
# with the task by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
