"""tallyloom: word counts, item co-occurrence and access-log analytics as Spark DataFrame jobs.

Layout:

* :mod:`tallyloom.functions` - column expressions (tokenizing, splitting, log parsing).
* :mod:`tallyloom.operators` - DataFrame-to-DataFrame operators that compose with ``DataFrame.transform``.
* :mod:`tallyloom.sources` - readers with fixed schemas and the ordered text writer.
* :mod:`tallyloom.plans` - ready queries over a folder of tables, and batch jobs with file entry points.
* :mod:`tallyloom.streaming` - incremental versions that survive stops and restarts.
"""

__version__ = "0.1.0"
