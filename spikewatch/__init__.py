"""spikewatch: payment-transaction screening on Apache Spark.

The library screens card transactions for amount spikes. It removes the
transactions of blacklisted clients, computes each client's trailing average
amount over an event-time window of the rows that arrived before, and flags a
transaction whose amount exceeds a multiple of that average. The same logic
runs as a batch backfill over landed tables and as a Structured Streaming job
over topic records.

Sub-packages:

- ``sources``: tables, topic records, blacklist files and settings files.
- ``functions``: column expressions (line parsing, exact sums, text rendering).
- ``operators``: DataFrame -> DataFrame building blocks (blacklist, trailing
  history, spike rule, running totals, data-quality profiles).
- ``plans``: the screening jobs and reports composed from the operators.
- ``streaming``: stateful streaming scoring and the streaming jobs.
- ``sinks``: table layouts for landing and merging results.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# The Python functions Spark runs on executors (the stateful stream scorer and
# one pandas UDF) are pickled by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
